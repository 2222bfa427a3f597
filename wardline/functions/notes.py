"""Field and section extraction from one-line templated visit notes.

A note starts with header fields ('Name: ', 'DOB: ', 'Address: ', 'Phone: '),
each ending with two spaces, followed by labelled paragraphs ending with four
spaces ('Summary: ...    Onset: ...'). Every extractor is a native regular
expression over the note, so a malformed note yields null or '' instead of an
error and the whole table is processed in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADERS = {"name": "Name", "dob": "DOB", "address": "Address", "phone": "Phone"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def header_value(text, label: str) -> Column:
    """Text after 'Label: ' up to the next two spaces (or the end); null if the label is absent."""
    pat = f"{label}: (.*?)(?:  |$)"
    t = _c(text)
    return F.when(t.rlike(f"{label}:"), F.regexp_extract(t, pat, 1))


def section(text, label: str, lower_labels: bool = False) -> Column:
    """Paragraph 'Label: ...' up to four spaces before the next label word and ':', trimmed.

    Labels are capitalised in raw notes and lower-case in redacted ones. An
    absent label gives ''. The first occurrence wins.
    """
    word = "[a-z]+" if lower_labels else "[A-Z][A-Za-z]*"
    pat = f"{label}: (.*?)(?=    {word}:|$)"
    t = F.coalesce(_c(text), F.lit(""))
    return F.when(t.contains(f"{label}:"), F.trim(F.regexp_extract(t, pat, 1))).otherwise(F.lit(""))


def _quoted(value: Column) -> Column:
    """A regex matching ``value`` literally."""
    return F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def redact(text) -> tuple[Column, Column]:
    """Redacted, lower-cased text and the incomplete-header flag.

    Each header value found is replaced everywhere, ignoring case, by its tag;
    every word of the name with two or more letters is also replaced as a whole
    word. This is pattern-based masking of the note's own header values, not a
    certified de-identification.
    """
    t = F.coalesce(_c(text), F.lit(""))
    values = {k: header_value(t, lab) for k, lab in HEADERS.items()}
    out = t
    for key in ("address", "phone", "dob", "name"):
        v = values[key]
        pat = F.concat(F.lit("(?iu)"), _quoted(v))
        out = F.when(F.coalesce(F.length(v), F.lit(0)) > 0,
                     F.regexp_replace(out, pat, F.lit(f"[{key}]"))).otherwise(out)
    words = F.filter(F.split(F.coalesce(values["name"], F.lit("")), r"\s+"),
                     lambda w: F.length(F.regexp_replace(w, r"[^\p{L}]", "")) >= 2)
    alt = F.array_join(F.transform(words, _quoted), "|")
    word_pat = F.concat(F.lit("(?iu)(?<![\\p{L}\\p{N}])(?:"), alt, F.lit(")(?![\\p{L}\\p{N}])"))
    out = F.when(F.size(words) > 0, F.regexp_replace(out, word_pat, F.lit("[name]"))).otherwise(out)
    source = F.coalesce(_c(text), F.lit(""))
    incomplete = F.lit(False)
    for label in HEADERS.values():
        incomplete = incomplete | ~source.contains(f"{label}:")
    return F.lower(out), incomplete


def sex_from_summary(summary: Column) -> Column:
    s = F.lower(summary)
    return (F.when(summary == "", None)
            .when(s.rlike(r"\bfemale\b"), 1).when(s.rlike(r"\bmale\b"), 0).cast("int"))


def age_from_summary(summary: Column) -> Column:
    a = F.regexp_extract(F.lower(summary), r"(\d+) year old", 1)
    return F.when(a != "", a.try_cast("int"))


def first_number(s: Column) -> Column:
    n = F.regexp_extract(s, r"(\d+(?:\.\d+)?)", 1)
    return F.when(n != "", n.try_cast("double"))


def zip_from_address(address: Column) -> Column:
    """The last run of exactly five digits in the address, as text."""
    runs = F.regexp_extract_all(F.coalesce(address, F.lit("")), F.lit(r"(?<!\d)(\d{5})(?!\d)"), 1)
    return F.when(F.size(runs) > 0, F.element_at(runs, -1))


def diagnosis_parts(sec: Column) -> tuple[Column, Column, Column]:
    """(diagnosis, icd, icd_prefix) from 'text (CODE)', lower-cased; absent parts are ''."""
    has_paren = sec.contains(" (")
    diag = F.when(has_paren, F.regexp_extract(sec, r"^(.*) \(", 1)).otherwise(sec)
    icd = F.lower(F.trim(F.regexp_extract(sec, r"\(([^()]*)\)[^()]*$", 1)))
    return F.lower(F.trim(diag)), icd, F.substring(icd, 1, 1)


def temperature_f(text: Column, temp_section: Column) -> Column:
    """The reported Fahrenheit value, else 98.6 when fever is denied, else null."""
    denied = F.lower(F.coalesce(text, F.lit(""))).contains("denies fever")
    return F.coalesce(first_number(temp_section), F.when(denied, F.lit(98.6)))


def bullets(sec: Column) -> Column:
    """Items of a '- ' bulleted section, trimmed and lower-cased, empty items dropped."""
    return F.filter(F.transform(F.split(sec, "- "), lambda x: F.lower(F.trim(x))), lambda x: x != "")


SYMPTOMS = ["cough", "fever", "sore throat", "headache", "shortness of breath"]


def sentences_with(sec: Column, word: str) -> Column:
    """The sentences of a section containing ``word`` (any case), joined by a space; '' if none."""
    parts = F.split(sec, r"(?<=[.!?])\s+")
    hit = F.filter(parts, lambda s: F.lower(s).contains(word) & (F.trim(s) != ""))
    return F.array_join(F.transform(hit, F.trim), " ")


ONSET_BUCKETS = [("today", 0), ("1-2 days", 1), ("3-6 days", 2), ("7-9 days", 3),
                 ("10-13 days", 4), ("2-3 weeks", 5), ("more than a month", 6)]


def onset(sec: Column) -> tuple[Column, Column]:
    """Onset bucket 0-6 (7 when absent or unmatched) and the sudden-onset flag."""
    s = F.lower(sec)
    bucket = F.lit(7)
    for phrase, b in reversed(ONSET_BUCKETS):
        bucket = F.when(s.contains(phrase), F.lit(b)).otherwise(bucket)
    sudden = (F.when(sec == "", None)
              .when(s.contains("suddenly") | (s.contains("today") & ~s.contains("gradually")), 1)
              .otherwise(0))
    return bucket.cast("int"), sudden.cast("int")


# Risk phrases: flag -> (phrases meaning 1, phrases meaning 0); a negative phrase wins.
RISK_PHRASES = {
    "health_worker": (["works in a healthcare setting"], ["does not work in healthcare"]),
    "smokes": (["smokes daily"], ["does not smoke", "former smoker"]),
    "confirmed_contact": (["has had contact with a confirmed case"],
                          ["denies contact with a confirmed case"]),
    "suspected_contact": (["exposed to a suspected case"], []),
    "pregnant": (["is pregnant", "unsure if pregnant"], ["is not pregnant"]),
}


def risk_flag(text, positive: list[str], negative: list[str]) -> Column:
    t = F.lower(F.coalesce(_c(text), F.lit("")))
    neg = F.lit(False)
    for p in negative:
        neg = neg | t.contains(p)
    pos = F.lit(False)
    for p in positive:
        pos = pos | t.contains(p)
    return F.when(neg, 0).when(pos, 1).cast("int")


def travel_flag(text) -> Column:
    return F.lower(F.coalesce(_c(text), F.lit(""))).contains("travelled outside").cast("int")
