"""Jobs over feeds, requests, notes and free text, run on one made-up hospital with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest

from tests.test_notes import NO_PHONE, NOTE
from wardline.plans import adapt, lookups, notes, snapshots
from wardline.sources.tables import MEASUREMENTS, SCHEMAS


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)


def snapshot(number: int, encounter: int, hour: float, received: float, **values: str) -> tuple:
    return (number, 1, encounter, 7, at(hour), at(received), *[values.get(c) for c in MEASUREMENTS])


FIRST = snapshot(10, 1, 0, 0, pulse="80 bpm", respirations="16", blood_pressure="120/", temperature="37.0", gcs="x", albumin="3.4 G/DL")
ORDERS = ["[5] OPIOID ANALGESICS", "opioid", "5", "Loop diuretic agents", "", None]
CLASSES = {5: "OPIOID ANALGESICS", 6: "LOOP DIURETICS", 7: "OPIOID ANTAGONISTS"}


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("hospital"))
    body = {"columns": {"pulse": ["80", "{}"], "blood_pressure": ["120/70", "x"], "sex": ["2", "1"], "heart_beat": ["1", "2"]},
            "entities": [{"id": "1", "type": "encounter"}, {"id": "2", "type": "encounter"}], "meta": {}}
    item = lambda stamp, value: f"{stamp}\x1d{value}"
    tables = {
        "snapshots": [FIRST, FIRST, snapshot(11, 1, 0, 2, pulse="90", spo2="97%"), snapshot(12, 2, 0, 0, respirations="20"),
                      snapshot(13, 3, 0, 0, pulse="refused", blood_pressure="900/60", temperature="98.4")],
        "score_log": [(1, 1, at(0), "m", 0.5, at(1)), (2, 9, at(0), "m", 0.5, at(1)), (3, 2, at(0), "m", None, at(1))],
        "requests": [(1, at(0), json.dumps(body)), (2, at(0), "{")],
        "series_feed": [(1, 10, "e1", "hr", "regular", "1\t2.5\t"), (2, 10, "e1", "rr", "regular", "5\t6\tx"),
                        (3, 10, "e2", "hr", "regular", "7\t8"), (4, 10, "e3", "hr", "regular", None),
                        (5, 10, "e1", "bp", "irregular", "\t".join(["1", item("2026-03-01 00:00:00", 5), item("2026-03-01 01:30:00", 6.5)])),
                        (6, 10, "e1", "bp", "irregular", "\t".join(["0", item("2026-03-01 00:00:00", 5)])),
                        (7, 10, "e1", "bp", "irregular", "\t".join(["1", item("2026-13-01 00:00:00", 5)])), (8, 10, "e1", "bp", "irregular", "1")],
        "notes": [(1, 1, None, at(0), NOTE), (2, 1, None, at(0), NO_PHONE), (3, 1, None, at(0), "")],
        "med_orders": [(i, 1, at(0), text, "1 mg") for i, text in enumerate(ORDERS)],
        "drug_classes": list(CLASSES.items()),
        "zip_locations": [(97001, "Mervale", "OR", "Oregon", 45.0, -120.0), (97002, "Mervale", "OR", "Oregon", 47.0, -122.0),
                          (10001, "Mervale", "NY", "New York", 41.0, -74.0), (10002, "Port Ash", "NY", "New York", 43.0, -76.0)],
        "patients": [(i, "m", "1", None, home) for i, home in enumerate(
            ["97002-1234", "Mervale, OR", "PORT ASH New York", " ny ", "Oregon", "Atlantis, OR", "unknown", None])],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_snapshots_as_manifest_table_and_selection(spark, hospital, tmp_path):
    scan = adapt.snapshot_scan(spark, hospital)
    assert scan.columns == ["patient_id", "encounter_id", "snapshot_hour", *MEASUREMENTS] and scan.count() == 5
    spark.read.parquet(f"{hospital}/snapshots.parquet").write.csv(f"{tmp_path}/feed", sep="\t", header=True)
    assert rows(adapt.snapshot_scan(spark, hospital, f"{tmp_path}/feed")) == rows(scan)

    clean = {r.encounter_id: r for r in adapt.clean_measurements(spark, hospital).collect()}
    assert (clean[1].pulse, clean[1].spo2, clean[1].temp_f, clean[2].respirations) == (90.0, 97.0, None, 20.0)
    assert list(clean[1].asDict())[2:7] == ["blood_pressure_sys", "arterial_pressure_sys", "blood_pressure_dia", "arterial_pressure_dia", "pulse"]
    # Columns by name and by position; what is no plain number takes the fill.
    assert rows(adapt.column_select(spark, hospital)) == [(1, at(0), 90.0, 0.0, 0.0, 0.0), (2, at(0), 0.0, 20.0, 0.0, 0.0),
                                                           (3, at(0), 0.0, 0.0, 0.0, 0.0)]
    assert rows(adapt.column_select(spark, hospital, ("pulse",), fill=None), "pulse") == [(90.0,), (None,), (None,)]
    assert rows(adapt.score_passthrough(spark, hospital), "score_id", "score", "pulse", "spo2") == [(1, 0.5, "90", "97%")]


def test_snapshots_that_fail_validation_are_listed_with_the_reason(spark, hospital):
    assert rows(snapshots.snapshot_quarantine(spark, hospital), "encounter_id", "column_name", "raw_value", "message") == [
        (3, "blood_pressure", "900/60", "out_of_range"), (3, "pulse", "refused", "unparsable")]


def test_requests_adapt_to_the_training_schema(spark, hospital):
    columns = ["entity_id", "pulse", "blood_pressure_sys", "blood_pressure_dia", "female", "pulse_pressure", "source"]
    assert rows(adapt.adapter_apply(spark, hospital), *columns) == [
        ("1", 80.0, 120.0, 70.0, 1.0, 50.0, "request"), ("2", None, None, None, 0.0, None, "request")]


def distance(a: Counter, b: Counter) -> float:
    return math.sqrt(sum((a[x] - b[x]) ** 2 for x in a | b))


def test_names_and_labels_match_their_nearest_neighbour(spark, hospital):
    near = min(SCHEMAS["snapshots"].names, key=lambda c: (distance(Counter("heart_beat"), Counter(c)), c))
    assert rows(lookups.name_match_join(spark, hospital), "source_name", "target_name") == [("heart_beat", near)]

    words = lambda text: Counter(text.lower().replace("[", " ").replace("]", " ").split())
    got = {r.med_order_id: (r.code, r.label) for r in lookups.label_fuzzy_join(spark, hospital).collect()}
    for i, text in enumerate(ORDERS):
        if text:
            code = min(CLASSES, key=lambda c: (distance(words(text), words(CLASSES[c])), c))
            assert got[i] == (code, CLASSES[code])
    assert got[5] == (0, "") and len(got) == len(ORDERS)


def test_homes_are_found_by_zip_state_then_city(spark, hospital):
    got = {r.patient_id: (r.method, r.latitude, r.longitude) for r in lookups.geocode(spark, hospital).collect()}
    assert got == {0: ("zip", 47.0, -122.0), 1: ("city", 46.0, -121.0), 2: ("city", 43.0, -76.0), 3: ("state", 42.0, -75.0),
                   4: ("state", 46.0, -121.0), 5: ("unmatched", None, None), 6: ("unmatched", None, None), 7: ("unmatched", None, None)}
    cities = {r[0]: tuple(r)[1:] for r in lookups.geo_by_city(spark, hospital).collect()}
    assert {1, 2} <= set(cities) and 46.0 in cities[1] and 43.0 in cities[2]


def test_note_jobs_agree_on_each_note(spark, hospital):
    wide = {r.note_id: r for r in notes.note_features(spark, hospital).collect()}
    assert len(wide) == 3 and (wide[1].sex, wide[1].age, wide[1].icd, wide[1].temp_f, wide[1].fever) == (1, 45, "j02.9", 98.6, 0)
    assert (wide[1].incomplete, wide[2].incomplete) == (False, True)
    for job, names in [(notes.note_demographics, ["sex", "age"]), (notes.note_diagnosis, ["icd"]), (notes.note_temperature, ["temp_f"]),
                       (notes.note_symptoms, ["fever"]), (notes.note_onset, ["onset_bucket"]), (notes.note_risk_flags, ["smokes"])]:
        got = {r.note_id: r for r in job(spark, hospital).collect()}
        assert {i: [r[n] for n in names] for i, r in got.items()} == {i: [r[n] for n in names] for i, r in wide.items()}
    cut = {r.note_id: r for r in notes.note_sections(spark, hospital).collect()}
    assert cut[1].onset == "symptoms started gradually 3-6 days ago." and "headache" in cut[1].symptoms
    assert "tarro" not in cut[1].reply


def test_words_are_cleaned_counted_and_expanded(spark, hospital):
    plain = {r.note_id: r for r in notes.text_normalize(spark, hospital).collect()}
    assert plain[1].n_tokens == len(plain[1].tokens) > 50 and not any(c.isdigit() for t in plain[1].tokens for c in t)
    kept = {r.note_id: r.tokens for r in notes.text_stopwords(spark, hospital).collect()}
    assert set(kept[1]) < set(plain[1].tokens) and "the" not in kept[1] and "cough" in kept[1]
    stems = {r.note_id: r[1] for r in notes.text_stem(spark, hospital).collect()}
    assert "symptom" in stems[1] and "symptoms" not in stems[1]
    assert {r.note_id for r in notes.text_expand(spark, hospital).collect()} == {1, 2, 3}
    total = Counter(t for own in kept.values() for t in own if len(t) > 1)
    frequent = dict(sorted(total.items(), key=lambda x: (-x[1], x[0]))[:5])
    got = notes.text_features(spark, hospital, 5).collect()
    assert {(r.note_id, r.term): r.n for r in got} == {(i, t): own.count(t) for i, own in kept.items() for t in frequent if t in own}
    items = {(r.note_id, r["item"]): r.present for r in notes.delimited_features(spark, hospital).collect()}
    assert items == {(i, s): int(i < 3) for i in (1, 2, 3) for s in ("cough", "headache")}
