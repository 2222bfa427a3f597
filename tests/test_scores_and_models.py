"""Jobs over stored scores against NumPy, and jobs around the fitted model against each other."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wardline.models import bundle as B
from wardline.models import dataset as D
from wardline.plans import evaluation, scoring

MODELS = ("risk24h_v3", "risk24h_v4")


@pytest.fixture(scope="module")
def scores(spark, mid_dir):
    """Per model, the labelled stored scores as (score ids, scores, labels)."""
    table = evaluation.scored(spark, mid_dir).select("model_name", "score_id", "score", "label").toPandas().sort_values("score_id")
    return {m: tuple(own[c].to_numpy() for c in ("score_id", "score", "label")) for m, own in table.groupby("model_name")}


def test_best_cutoff_is_the_first_with_the_highest_accuracy(spark, mid_dir, scores):
    for r in evaluation.optimum_cutoff(spark, mid_dir).collect():
        _, score, label = scores[r.model_name]
        hits = [((score > i / 100) == label).mean() for i in range(101)]
        assert r.acc == pytest.approx(max(hits)) and ((score > r.cutoff) == label).mean() == pytest.approx(max(hits))
        assert all(hits[i] < max(hits) for i in range(round(r.cutoff * 100)))
        assert r.n_obs == len(score) and r.tp == ((score > r.cutoff) & (label == 1)).sum()


def test_curves_match_counts_above_each_score(spark, mid_dir, scores):
    roc, pr = (job(spark, mid_dir).toPandas() for job in (evaluation.roc_curve, evaluation.precision_recall))
    for model, (_, score, label) in scores.items():
        own = roc[roc.model_name == model].sort_values("seq")
        assert own.threshold.iloc[0] == score.max() + 1 and set(own.threshold[1:]) <= set(score) and len(own) > 10
        for r in own.itertuples():
            assert r.tpr == pytest.approx((label[score >= r.threshold] == 1).sum() / label.sum())
            assert r.fpr == pytest.approx((label[score >= r.threshold] == 0).sum() / (1 - label).sum())
        own = pr[(pr.model_name == model) & pr.threshold.notna()]
        for r in own.itertuples():
            above = label[score >= r.threshold]
            assert (r.precision, r.recall) == pytest.approx((above.mean(), above.sum() / label.sum()))


def test_report_repeats_the_counts(spark, mid_dir, scores):
    got = {(r.model_name, r.section, r.metric): r.value for r in evaluation.binary_report(spark, mid_dir, 0.2).collect()}
    for model, (_, score, label) in scores.items():
        alert = score > 0.2
        assert got[model, "overall", "n"] == len(score) and got[model, "overall", "prevalence"] == pytest.approx(label.mean())
        assert got[model, "class_1", "precision"] == pytest.approx(label[alert].mean())
        assert got[model, "class_0", "recall"] == pytest.approx((~alert[label == 0]).mean())


def test_ranks_follow_exact_percentiles(spark, mid_dir):
    stored = evaluation.valid_scores(spark, mid_dir).select("score_id", "model_name", "score").toPandas().set_index("score_id")
    got = evaluation.quantile_rank_approx(spark, mid_dir).toPandas().set_index("score_id")
    for model, own in stored.groupby("model_name"):
        edges = np.quantile(own.score, [k / 100 for k in range(1, 100)])
        away = np.abs(own.score.to_numpy()[:, None] - edges).min(axis=1) > 1e-9  # on an edge, rounding decides
        want = 1 + (edges[None, :] <= own.score.to_numpy()[:, None]).sum(axis=1)
        assert (got["rank"].loc[own.index].to_numpy() == want)[away].all()
    ranks = evaluation.quantile_rank(spark, mid_dir).toPandas().sort_values("score")
    assert ranks["rank"].is_monotonic_increasing and ranks["rank"].between(1, 100).all()


def test_resampling_caps_large_sets_only(spark, mid_dir, scores):
    for cap in (10_000, 500):
        got = evaluation.bootstrap_cap(spark, mid_dir, cap=cap).toPandas()
        for model, own in got.groupby("model_name"):
            ids = scores[model][0]
            assert len(own) == min(cap, len(ids)) and set(own.score_id) <= set(ids)
            assert own.score_id.is_unique == (len(ids) <= cap)


def test_explanations_of_one_model_agree(spark, small_dir):
    key = ["encounter_id", "snapshot_hour"]
    probability = {tuple(r)[:2]: r.probability for r in scoring.batch_score(spark, small_dir).select(*key, "probability").collect()}
    full = {(r.encounter_id, r.snapshot_hour): r for r in scoring.tree_contributions(spark, small_dir).collect()}
    percent = {(r.encounter_id, r.snapshot_hour): {p.feature: p.percent for p in r.percent} for r in scoring.contribution_percent(spark, small_dir).collect()}
    batch = {(r.encounter_id, r.snapshot_hour): r for r in scoring.risk_score_batch(spark, small_dir).collect()}
    assert set(probability) == set(full) == set(percent) == set(batch)
    for at, r in full.items():
        parts = {c.feature: c.contribution for c in r.contributions}
        assert r.bias + sum(parts.values()) == pytest.approx(math.log(probability[at] / (1 - probability[at])), abs=1e-6)
        total = sum(map(abs, parts.values()))
        assert all(abs(percent[at][f] - 100 * abs(c) / total) < 0.051 for f, c in parts.items())
        top = batch[at].top_features
        assert [t.percent for t in top] == [percent[at][t.feature] for t in top]
        least = min(abs(parts[t.feature]) for t in top)
        assert len(top) == 5 and sum(abs(c) > least for c in parts.values()) <= 4
        assert [parts[t.feature] for t in top] == sorted((parts[t.feature] for t in top), reverse=True)

    places = scoring.top_contributions(spark, small_dir).where("place = 1").collect()
    assert {(r.encounter_id, r.snapshot_hour): r.feature for r in places} == {at: r.top_features[0].feature for at, r in batch.items()}
    mean = {}
    for r in full.values():
        for c in r.contributions:
            mean[c.feature] = mean.get(c.feature, 0) + abs(c.contribution) / len(full)
    for r in scoring.top_importance(spark, small_dir).collect():
        assert r.mean_abs_contribution == pytest.approx(mean[r.feature])
    for r in scoring.standard_output(spark, small_dir, "2026-06-01").collect():
        assert r.prediction == pytest.approx(probability[r.encounter_id, r.snapshot_hour], abs=0.00051)
        assert r["rank"] == batch[r.encounter_id, r.snapshot_hour]["rank"]
    texts = scoring.score_narrative(spark, small_dir).collect()
    assert all(f"Risk score {r.probability:.3f}, rank {r['rank']} of 100" in r.narrative for r in texts[:200])


def test_fits_start_few_tasks_per_pass(spark):
    rows = spark.range(1000).repartition(64).persist()
    packed = D.for_fit(rows)
    assert packed.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in packed.collect()) == list(range(1000))
    rows.unpersist()
    few = spark.range(1000).repartition(3)
    assert D.for_fit(few) is few


def test_missing_bundles_are_fitted_on_one_feature_table(spark, small_dir, monkeypatch):
    tables, kinds = [], []
    monkeypatch.setattr(scoring.B, "exists", lambda spark, path: "/forest/" in path)
    monkeypatch.setattr(scoring.D, "labelled_features", lambda spark, base: tables.append(base) or spark.range(1))
    monkeypatch.setattr(scoring, "_fit_bundle", lambda spark, base, kind, lab: (kinds.append(kind), lab))
    scoring.fit_missing(spark, small_dir, ("gbt", "forest", "logistic"))
    assert (tables, kinds) == ([small_dir], ["gbt", "logistic"])
