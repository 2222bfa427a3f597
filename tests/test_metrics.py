"""Class metrics, AUC and curves on small hand-checked score sets."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from wardline.operators import metrics as MT


@pytest.fixture
def six(spark):
    rows = [(0, 0, 0.3), (0, 0, 0.1), (0, 1, 0.3), (1, 0, 0.2), (1, 1, 0.5), (1, 1, 0.1)]
    return spark.createDataFrame(rows, "id int, label int, score double")


def test_class_performance_hand_values(six):
    r = MT.class_performance(six, [], 0.2).first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (2, 1, 2, 1)
    assert r["auc"] == pytest.approx(2 / 3)
    assert r["mcc"] == pytest.approx(1 / 3)
    assert r["no_info_accuracy"] == pytest.approx(0.5)


def test_auc_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 200)
    scores = np.round(rng.random(200), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)],
                               "label int, score double")
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    want = np.mean([1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)])
    assert MT.auc(df, []).first()["auc"] == pytest.approx(want)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert MT.auc(df, []).first()["auc"] is None


def test_roc_points_known_curve(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    pts = MT.roc_points(df, []).orderBy("seq").collect()
    assert [p["fpr"] for p in pts] == pytest.approx([0, 0, 0.5, 0.5, 1])
    assert [p["tpr"] for p in pts] == pytest.approx([0, 0.5, 0.5, 1, 1])


def test_cutoff_sweep_matches_direct_counts(spark):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300), 2)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)],
                               "label int, score double")
    for r in MT.cutoff_sweep(df, []).collect():
        # The grid is 0.01 + 0.01 i in doubles; compare against that exact value.
        pred = scores > r["cutoff"]
        tp = int(np.sum(pred & (labels == 1)))
        tn = int(np.sum(~pred & (labels == 0)))
        assert r["acc"] == pytest.approx((tp + tn) / len(labels))
        assert r["n_pred_pos"] == int(pred.sum())
