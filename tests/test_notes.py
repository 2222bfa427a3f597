"""Visit-note extractors on notes written in the table's format."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.functions import notes as N
from wardline.plans import notes as NP

# Made-up visit notes for the test: invented names, addresses and phone numbers.
NOTE = ("Name: Tarro Vel  DOB: 04/11/1980  Address: 12 Quill Road, Mervale, OR 97001  Phone: 555-0199  "
        "Summary: Tarro Vel is a 45 year old female with cough.    Onset: Symptoms started gradually 3-6 days ago."
        "    Symptoms:    - cough    - headache    Denies: Patient denies fever. Patient denies shortness of breath."
        "    Exposure: Patient denies contact with a confirmed case. Patient does not work in healthcare."
        "    Weight: 150 lbs    Smoking: Patient smokes daily.    Pregnancy: Patient is not pregnant."
        "    Reply: Hello Tarro, call 555-0199 if worse.    Diagnosis: Acute pharyngitis (J02.9)")
NO_PHONE = NOTE.replace("Phone: 555-0199  ", "").replace("gradually 3-6 days ago", "suddenly today")


def frame(spark):
    return spark.createDataFrame([(1, NOTE), (2, NO_PHONE)], "note_id long, text string")


def test_redaction_masks_header_values_everywhere(spark):
    red, incomplete = N.redact(F.col("text"))
    rows = frame(spark).select("note_id", red.alias("r"), incomplete.alias("i")).orderBy("note_id").collect()
    first = rows[0]["r"]
    assert "tarro" not in first and "555-0199" not in first and "quill road" not in first
    assert "[phone]" in first and "[name]" in first and first == first.lower()
    assert [r["i"] for r in rows] == [False, True]


def test_demographics_onset_temperature_and_diagnosis(spark):
    df = frame(spark)
    demo = NP.demographic_columns()
    b, sudden = N.onset(N.section(F.col("text"), "Onset"))
    diag, icd, prefix = N.diagnosis_parts(N.section(F.col("text"), "Diagnosis"))
    rows = df.select("note_id", *[v.alias(k) for k, v in demo.items()], b.alias("bucket"),
                     sudden.alias("sudden"), NP.temperature_column().alias("temp"),
                     diag.alias("diag"), icd.alias("icd"), prefix.alias("prefix")) \
        .orderBy("note_id").collect()
    r = rows[0]
    assert (r["sex"], r["age"], r["weight"], r["zip"]) == (1, 45, 150.0, "97001")
    assert (r["bucket"], r["sudden"]) == (2, 0)
    assert (rows[1]["bucket"], rows[1]["sudden"]) == (0, 1)
    assert r["temp"] == 98.6
    assert (r["diag"], r["icd"], r["prefix"]) == ("acute pharyngitis", "j02.9", "j")


def test_risk_flags_honour_denials(spark):
    flags = NP.risk_columns()
    r = frame(spark).select(*[v.alias(k) for k, v in flags.items()]).first()
    assert r["confirmed_contact"] == 0 and r["health_worker"] == 0
    assert r["smokes"] == 1 and r["pregnant"] == 0 and r["travel"] == 0


def test_symptom_bullets(spark):
    cols = NP.symptom_columns()
    r = frame(spark).select(*[v.alias(k) for k, v in cols.items()]).first()
    assert (r["cough"], r["headache"], r["fever"]) == (1, 1, 0)
    assert "fever" in r["denied_fever"]
