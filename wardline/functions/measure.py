"""Parsing raw bedside measurement text into numbers, codes and flags.

All builders return ``Column`` expressions, so a whole table is cleaned in one
projection; no Python runs per row. They match each pattern once per cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned decimal: digits with an optional fraction.
UNSIGNED = r"(\d+(?:\.\d+)?)"
# A signed number for lab values: optional minus directly before it, comma
# thousands groups, or a leading point.
SIGNED = r"(-?)(\d{1,3}(?:,\d{3})+(?:\.\d+)?|\d+(?:\.\d+)?|\.\d+)"
# Whole text that is a plain number on its own.
WHOLE_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

POUNDS_PER_KG = 2.204623


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def present(col) -> Column:
    """True when a cell holds a value: not null, not blank and not the '{}' marker."""
    t = F.trim(_c(col))
    return _c(col).isNotNull() & (t != F.lit("")) & (t != F.lit("{}"))


def numbers(col) -> Column:
    """All unsigned decimal numbers in the text, in order, as an array of strings."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(UNSIGNED), 1)


def nth_number(col, n: int) -> Column:
    """The n-th (1-based) unsigned decimal in the text as a double, or null."""
    return F.try_element_at(numbers(col), F.lit(n)).try_cast("double")


def first_number(col) -> Column:
    return nth_number(col, 1)


def clean_pressure(col) -> tuple[Column, Column]:
    """Systolic and diastolic parts: the first and second number, each kept in (0, 700)."""
    def bounded(x: Column) -> Column:
        return F.when((x > 0) & (x < 700), x)
    return bounded(nth_number(col, 1)), bounded(nth_number(col, 2))


def clean_temperature(col) -> tuple[Column, Column]:
    """Fahrenheit and Celsius from the first number; its size decides the unit.

    (0, 50) reads as Celsius, [50, 130) as Fahrenheit, anything else is null.
    A written unit is ignored on purpose: the size rule is what the model saw.
    """
    x = first_number(col)
    is_c = (x > 0) & (x < 50)
    is_f = (x >= 50) & (x < 130)
    temp_f = F.when(is_c, x * 9 / 5 + 32).when(is_f, x)
    temp_c = F.when(is_c, x).when(is_f, (x - 32) * 5 / 9)
    return temp_f, temp_c


def clean_weight(col) -> tuple[Column, Column]:
    """Pounds and kilograms from weight text with kg, g, lb(s) [+ oz] or oz units.

    A bare number is already pounds. A value with a unit must land in [0, 551) lb.
    """
    t = F.lower(F.trim(F.coalesce(_c(col), F.lit(""))))

    def grab(pattern: str, idx: int = 1) -> Column:
        return F.regexp_extract(t, pattern, idx)

    def num(s: Column) -> Column:
        return s.try_cast("double")  # null for the empty text of a pattern that does not occur

    kg = num(grab(r"(\d+(?:\.\d+)?)\s*kg\b"))
    g = num(grab(r"(\d+(?:\.\d+)?)\s*g\b"))
    lb_pat = r"(\d+(?:\.\d+)?)\s*lbs?(?:\s*(\d+(?:\.\d+)?)\s*oz)?"
    lb = num(grab(lb_pat, 1))
    lb_oz = num(grab(lb_pat, 2))
    oz = num(grab(r"(\d+(?:\.\d+)?)\s*oz\b"))
    bare = F.when(t.rlike(r"^\d+(?:\.\d+)?$"), t.try_cast("double"))
    with_unit = F.coalesce(kg * POUNDS_PER_KG, g / 1000 * POUNDS_PER_KG,
                           lb + F.coalesce(lb_oz, F.lit(0.0)) / 16, oz / 16)
    # The lambda computes the weight once for its three uses. It also keeps this projection out of
    # whole-stage code, whose one method would be too long for the JVM to compile.
    checked = F.transform(F.array(with_unit), lambda w: F.when((w >= 0) & (w < 551), w))[0]
    pounds = F.coalesce(bare, checked)
    return pounds, pounds / POUNDS_PER_KG


def clean_numeric(col) -> Column:
    """A lab or vital value as a double.

    The whole trimmed text when it is a number; otherwise the first number in
    it, keeping a minus sign directly in front, allowing '.5' and joining '1,200'.
    """
    t = F.trim(_c(col))
    whole = F.when(t.rlike(WHOLE_NUMBER), t.try_cast("double"))
    first = F.translate(F.regexp_extract(t, SIGNED, 0), ",", "").try_cast("double")
    return F.coalesce(whole, first)


# Allowed levels of the categorical observations, with their codes.
AVPU_LEVELS = {"ALERT": 1, "RESPONSIVE TO VOICE": 2, "RESPONSIVE TO PAIN": 3, "UNRESPONSIVE": 4}
IV_DEVICE_LEVELS = {"WDL EXCEPT (SEE ASSESSMENT)": 1, "WDL": 2}


def whitelist(col, levels: dict[str, int]) -> tuple[Column, Column]:
    """Upper-cased value when it is an allowed level (no trimming), and its code."""
    u = F.upper(_c(col))
    codes = F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))])
    code = F.try_element_at(codes, u).cast("int")
    return F.when(code.isNotNull(), u), code


# Text values read as true by the boolean converter (compared lower-cased).
TRUTHY = ["1", "true", "t", "yes", "y"]


def truthy(col, values: list[str] | None = None) -> Column:
    """True when the trimmed, lower-cased text is a truthy word; false otherwise, null included."""
    vals = [v.lower() for v in (values or TRUTHY)]
    return F.coalesce(F.lower(F.trim(_c(col))).isin(vals), F.lit(False))


def equals_code(col, code: str) -> Column:
    """True when the trimmed text equals ``code``; false otherwise, null included."""
    return F.coalesce(F.trim(_c(col)) == F.lit(code), F.lit(False))
