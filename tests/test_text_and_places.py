"""Term weights, vocabularies and nearest places of small made-up tables, worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest

from wardline.plans import lookups, notes
from wardline.sources.tables import SCHEMAS, read_table

# Notes made up for the test.
NOTES = {1: "Fever fever cough. Email me: a@b.org  Symptoms: - dry cough - fever    ",
         2: "Cough since Monday  Symptoms: - nausea - dry cough - dry cough    ",
         3: "cough", 4: ""}


@pytest.fixture(scope="module")
def clinic(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("clinic"))
    rows = [(i, 1, None, dt.datetime(2026, 2, i), text) for i, text in NOTES.items()]
    spark.createDataFrame(rows, SCHEMAS["notes"]).write.parquet(f"{folder}/notes.parquet")
    metas = [{"batch": "7", "client": "unit-2"}, {"client": "unit-10", "batch": "9.5"}, {}]
    bodies = [json.dumps({"columns": {}, "entities": [], "meta": meta}) for meta in metas]
    rows = [(i, dt.datetime(2026, 2, 1), body) for i, body in enumerate([*bodies, "{"])]
    spark.createDataFrame(rows, SCHEMAS["requests"]).write.parquet(f"{folder}/requests.parquet")
    return folder


def test_term_weights(spark, clinic):
    tokens = {r.note_id: [t for t in r.tokens if len(t) > 1] for r in notes.text_stopwords(spark, clinic).collect()}
    assert tokens[3] == ["cough"] and tokens[4] == []
    in_notes = Counter(t for own in tokens.values() for t in set(own))
    want = {}
    for note, own in tokens.items():
        raw = {t: n * (math.log(5 / (1 + in_notes[t])) + 1) for t, n in Counter(own).items()}
        want |= {(note, t): w / math.hypot(*raw.values()) for t, w in raw.items()}
    got = {(r.note_id, r.term): r.weight for r in notes.tfidf(spark, clinic).collect()}
    assert got == pytest.approx(want)


def test_hashed_counts_keep_every_token(spark, clinic):
    tokens = {r.note_id: r.tokens for r in notes.text_stopwords(spark, clinic).collect()}
    got = notes.hash_features(spark, clinic).collect()
    assert all(0 <= r.bucket < 1024 and r.n > 0 for r in got)
    totals = Counter()
    for r in got:
        totals[r.note_id] += r.n
    assert totals == Counter({note: len(own) for note, own in tokens.items() if own})
    # One word has one bucket, whatever note it is in.
    alone = [r.bucket for r in got if r.note_id == 3]
    assert len(alone) == 1 and all(alone[0] in {r.bucket for r in got if r.note_id == note} for note in (1, 2))


def test_nearest_departments_match_a_full_ranking(spark, small_dir):
    zips = {r.zip: (r.latitude, r.longitude) for r in read_table(spark, small_dir, "zip_locations").collect()}
    wards = [(r.department_id, *zips[r.zip]) for r in read_table(spark, small_dir, "departments").collect() if r.zip in zips]
    want = {}
    for home in lookups.geocode(spark, small_dir).where("latitude IS NOT NULL").collect():
        ranked = sorted((math.hypot(home.latitude - lat, home.longitude - lon), ward) for ward, lat, lon in wards)
        want |= {(home.patient_id, i + 1): (ward, pytest.approx(d)) for i, (d, ward) in enumerate(ranked[:3])}
    for inline in (1000, 0):  # ranked in the plan, and through the grid
        got = {(r.patient_id, r["rank"]): (r.department_id, r.distance) for r in lookups.knn_join(spark, small_dir, inline=inline).collect()}
        assert got == want
