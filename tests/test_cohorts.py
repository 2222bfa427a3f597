"""Jobs that follow patients over time: plain SQL, and a made-up ward with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wardline.plans import cohorts
from wardline.sources.tables import SCHEMAS

CASES = [(cohorts.feed_health, cohorts.FEED_HEALTH_SQL), (cohorts.note_outcomes, cohorts.NOTE_OUTCOMES_SQL),
         (cohorts.death_incidence, cohorts.DEATH_INCIDENCE_SQL)]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory) -> str:
    """Patient 1 stays from hour 0 to 3 and comes back to die; patient 2 is still there."""
    folder = str(tmp_path_factory.mktemp("ward"))

    def write(name: str, rows: list[tuple]) -> None:
        width = len(SCHEMAS[name].fields)
        spark.createDataFrame([r + (None,) * (width - len(r)) for r in rows], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    write("encounters", [(1, 1, 7, "Inpatient", at(0), at(3)), (2, 1, 7, "Inpatient", at(30), None), (3, 2, 8, "Inpatient", at(0), None)])
    write("outcomes", [(2, "Expired", at(34.5), at(40), "ADT")])
    write("snapshots", [(10, 1, 1, 7, at(0), at(0.5)), (11, 1, 1, 7, at(1), at(2.5)), (11, 1, 1, 7, at(1), at(2.5)), (12, 1, 1, 7, at(1), at(9)),
                        (13, 1, 1, 7, at(9), at(9)), (20, 2, 3, 8, at(2), at(2))])
    write("notes", [(1, 1, None, at(2), ""), (2, 1, None, at(3), ""), (3, 1, None, at(30), ""), (4, 2, None, at(-1), ""), (5, 9, None, at(0), "")])
    write("score_log", [(1, 1, at(1), "m", 0.95, at(1)), (2, 2, at(30), "m", 1.0, at(1)), (3, 2, at(30), "m", 0.97, at(1)),
                        (4, 3, at(0), "m", 0.9, at(1)), (5, 3, at(3), "m", 0.1, at(4))])
    return folder


def test_feed_health_counts_expected_hours(spark, ward):
    got = sorted(tuple(r)[1:] for r in cohorts.feed_health(spark, ward).collect())
    # The second encounter has no snapshot and no discharge, so nothing is expected of it.
    assert got == [(7, 4, 2, 1, 1, 1), (8, 3, 2, 0, 0, 0)]


def test_notes_look_ahead_in_time(spark, ward):
    got = {r.note_id: tuple(r)[2:] for r in cohorts.note_outcomes(spark, ward).collect()}
    assert got == {1: (True, 2, 28.0, 32.5), 2: (False, 2, 27.0, 31.5), 3: (True, None, None, 4.5), 4: (False, 3, 1.0, None),
                   5: (False, None, None, None)}


def test_discharge_competes_with_death(spark, ward):
    got = sorted(tuple(r) for r in cohorts.death_incidence(spark, ward).collect())
    assert got == [("m", 9, 2, 3, 0, 1, 0.0), ("m", 9, 5, 1, 1, 0, pytest.approx(2 / 3))]
