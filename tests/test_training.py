"""The training table: plain SQL, and a made-up stay with late and corrected rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tests.oracle import assert_same, duck
from wardline.plans import training

HOUR = 3_600_000_000


def test_training_set_matches_sql(spark, mid_dir):
    assert_same(training.training_set(spark, mid_dir), duck(mid_dir), training.TRAINING_SET_SQL)


def test_later_arrivals_change_nothing():
    nan = np.nan
    # hour, received, id, values: hour 1 comes three hours late, hour 2 is corrected in time and once more too late.
    rows = [(0, 0, 1, 70, 5), (1, 4, 2, 99, 9), (2, 2, 3, nan, 6), (2, 3, 4, 80, nan), (2, 9, 5, 55, 55), (4, 4, 6, nan, nan)]
    hours, received, ids, *values = np.array(rows, float).T
    times, known = training.known_measures(hours * HOUR, received * HOUR, ids, np.array(values).T)
    assert (times / HOUR).tolist() == [0, 2, 4]
    assert known.tolist() == [[70, 5], [80, 5], [80, 9]]


def test_each_quarter_learns_from_settled_labels_only(spark, mid_dir):
    got = training.rolling_retrain(spark, mid_dir).collect()
    hours = training.training_set(spark, mid_dir).select("snapshot_hour").toPandas()["snapshot_hour"]
    assert [r.n_train for r in got] == [(hours <= r.quarter_start - dt.timedelta(hours=24)).sum() for r in got]
    assert got[0].n_train == 0 and got[0].retrained_auc is None
    assert all(r.retrained_auc > 0.9 and 0 < r.n_positive < r.n_obs for r in got[1:])
