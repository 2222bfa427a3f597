"""Measurement cleaners on text written from known numbers in every format of the feed, and on missing text."""

from __future__ import annotations

import re

import pytest

from wardline.functions import measure as M
from wardline.operators import snapshot_features as SF
from wardline.sources.tables import read_table


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


MISSING = [None, "", "{}", "   "]


def cleaned(spark, texts, *columns):
    """The cleaned values of many texts at once, in their order."""
    table = spark.createDataFrame(list(enumerate(texts)), "at int, x string")
    named = [c.alias(f"c{i}") for i, c in enumerate(columns)]
    return [tuple(r)[1:] for r in table.select("at", *named).orderBy("at").collect()]


def test_lab_text_gives_its_number_whatever_surrounds_it(spark):
    """Labs as the feed writes them: a bare number, a unit, a bound, a graded sign or a scale's label."""
    written = {}
    for i in range(40):
        n = i * 37 % 611
        written |= {f"{n}": n, f"{n / 10} G/DL": n / 10, f"<{n} U/L": n, f">{n}": n, f"-{n} MMOL/L": -n,
                    f"{n}%": n, f"{n % 5}+": n % 5, f"-{n % 5}-->drowsy": -(n % 5), f" {n}.0 ": n}
    got = cleaned(spark, written, M.clean_numeric("x"))
    assert got == [(pytest.approx(float(n)),) for n in written.values()]
    assert cleaned(spark, [*MISSING, "refused", "NEG"], M.clean_numeric("x")) == [(None,)] * 6


def test_pressure_text_splits_in_two(spark):
    for high, low in [(96, 51), (143, 88), (207, 119)]:
        texts = [f"{high}/{low}", f"{high} / {low}", f"BP {high}/{low} mmHg", f"{high}/"]
        assert cleaned(spark, texts, *M.clean_pressure("x")) == [(high, low)] * 3 + [(high, None)]
    assert cleaned(spark, MISSING, *M.clean_pressure("x")) == [(None, None)] * 4
    # A reading no patient can have is dropped, its partner stays.
    assert cleaned(spark, ["7777/64"], *M.clean_pressure("x")) == [(None, 64)]


def test_temperature_unit_follows_from_its_size(spark):
    for celsius in (34.5, 37.0, 41.3):
        fahrenheit = celsius * 1.8 + 32
        texts = [f"{celsius}", f"{celsius} C", f"{celsius} °C ({fahrenheit:.1f} °F)",
                 f"{fahrenheit:.2f}", f"{fahrenheit:.2f} F", f"Temp {fahrenheit:.2f}"]
        assert cleaned(spark, texts, *M.clean_temperature("x")) == [pytest.approx((fahrenheit, celsius))] * 6
    assert cleaned(spark, [*MISSING, "555"], *M.clean_temperature("x")) == [(None, None)] * 5


def test_one_weight_reads_the_same_in_every_unit(spark):
    for ounces in (1040, 2216, 3333):
        pounds, kilos = ounces / 16, ounces / 16 / M.POUNDS_PER_KG
        texts = [f"{kilos:.6f} kg", f"{kilos * 1000:.3f} g", f"{ounces} oz", f"{pounds}", f"{pounds} lbs",
                 f"{ounces // 16} lbs {ounces % 16} oz", f"{ounces // 16}lbs{ounces % 16}oz"]
        assert cleaned(spark, texts, *M.clean_weight("x")) == [pytest.approx((pounds, kilos), rel=1e-6)] * 7
    assert [lb for lb, _ in cleaned(spark, [*MISSING, "4000 kg", "asleep"], *M.clean_weight("x"))] == [None] * 6


def test_whitelist_and_flags(spark):
    df = one_col(spark, ["Alert", "alert ", "Responsive to Voice", "Confused", None])
    v, code = M.whitelist("x", M.AVPU_LEVELS)
    rows = df.select(v.alias("v"), code.alias("c")).collect()
    assert [(r["v"], r["c"]) for r in rows] == [
        ("ALERT", 1), (None, None), ("RESPONSIVE TO VOICE", 2), (None, None), (None, None)]
    flags = one_col(spark, ["1", "0", " yes", None, "Y"]).select(M.truthy("x").alias("t")).collect()
    assert [r["t"] for r in flags] == [True, False, True, False, True]


def test_present_marks_missing_markers(spark):
    rows = one_col(spark, ["", " {} ", None, "84"]).select(M.present("x").alias("p")).collect()
    assert [r["p"] for r in rows] == [False, False, False, True]


def test_generated_methods_stay_short_enough_to_compile(spark, small_dir, capsys):
    """The JVM only interprets methods over 8,000 bytes, which makes cleaning a whole table slow."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only a final plan shows its generated code
    try:
        SF.cleaned(read_table(spark, small_dir, "snapshots")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes) < 8000
