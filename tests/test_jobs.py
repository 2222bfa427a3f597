"""Jobs over the smallest tables: invariants, round trips and independent NumPy checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.functions.stem import stem as stem_of
from wardline.plans import adapt, evaluation, features, transforms
from wardline.session import output_path


def test_quantile_transform_matches_numpy_interpolation(spark, small_dir):
    got = transforms.quantile_transform(spark, small_dir, n_quantiles=50).toPandas()
    x = got["pulse"].dropna().to_numpy()
    q = np.quantile(x, np.linspace(0, 1, 50))
    refs = np.linspace(0, 1, 50)
    # Average of the forward and backward interpolation, so tied quantiles share a mean position.
    want = 0.5 * (np.interp(x, q, refs) - np.interp(-x, -q[::-1], -refs[::-1]))
    assert np.allclose(got["pulse_quantile"].dropna().to_numpy(), want)


def test_contingency_scores_known_values():
    # Two labelings of four items: [0, 0, 1, 1] and [0, 0, 1, 2].
    t = np.array([[2, 0, 0], [0, 1, 1]])
    s = transforms._contingency_scores(t)
    assert s["adjusted_rand"] == pytest.approx(0.5714285714285715)
    assert s["homogeneity"] == pytest.approx(1.0)
    # H(K) = 1.5 ln 2 and H(K | C) = 0.5 ln 2, so completeness is 1 - 1/3.
    assert s["completeness"] == pytest.approx(2 / 3)
    same = transforms._contingency_scores(np.array([[2, 0], [0, 2]]))
    assert same["adjusted_rand"] == pytest.approx(1.0) and same["v_measure"] == pytest.approx(1.0)


def test_power_transform_is_standardised(spark, small_dir):
    out = transforms.power_transform(spark, small_dir)
    st = out.agg(F.avg("pulse_power").alias("m"), F.stddev_pop("pulse_power").alias("s")).first()
    assert abs(st["m"]) < 1e-9 and st["s"] == pytest.approx(1.0)


def test_scale_range_spans_unit_interval(spark, small_dir):
    st = transforms.scale_range(spark, small_dir).agg(F.min("pulse_minmax"), F.max("pulse_minmax")).first()
    assert tuple(st) == pytest.approx((0.0, 1.0))


def test_holdout_keeps_encounters_whole_with_exact_share(spark, small_dir):
    s = features.split_holdout(spark, small_dir)
    per = s.groupBy("encounter_id").agg(F.count_distinct("split").alias("n"),
                                        F.first("split").alias("split"))
    assert per.filter("n > 1").count() == 0
    share = per.filter("split = 'test'").count() / per.count()
    assert 0.30 <= share <= 0.36


def test_group_folds_keep_patients_whole(spark, small_dir):
    s = adapt.split_group(spark, small_dir)
    assert s.groupBy("patient_id").agg(F.count_distinct("fold").alias("n")).filter("n > 1").count() == 0
    assert {r["fold"] for r in s.select("fold").distinct().collect()} <= set(range(5))


def test_kfold_sizes(spark, small_dir):
    folds = features.split_kfold(spark, small_dir)
    n = folds.count()
    sizes = sorted(((r["fold"], r["count"]) for r in folds.groupBy("fold").count().collect()))
    want = [n // 5 + (1 if f < n % 5 else 0) for f in range(5)]
    assert [c for _, c in sizes] == want


def test_population_stability_matches_numpy(spark):
    import datetime as dt

    from wardline.plans import monitoring

    rng = np.random.default_rng(8)
    train = rng.normal(0, 1, 400)
    later = rng.normal(0.5, 1, 300)
    rows = ([("f", dt.date(2026, 3, 1), float(v)) for v in train]
            + [("f", dt.date(2026, 10, 1), float(v)) for v in later])
    df = spark.createDataFrame(rows, "feature string, month date, value double")
    got = {r["month"]: r["psi"] for r in monitoring._psi(df, "feature", bins=10).collect()}
    edges = np.quantile(train, np.linspace(0.1, 0.9, 9))

    def shares(x):
        b = np.searchsorted(edges, x, side="right")  # edges at or below each value
        return np.bincount(b, minlength=10) / len(x)
    q = np.maximum(shares(train), monitoring.EPS)
    p = np.maximum(shares(later), monitoring.EPS)
    assert got[dt.date(2026, 10, 1)] == pytest.approx(float(np.sum((p - q) * np.log(p / q))))
    assert got[dt.date(2026, 3, 1)] == pytest.approx(0.0, abs=1e-12)


def test_redacted_notes_flag_missing_headers(spark, mid_dir):
    from wardline.plans.notes import note_redact

    labels = ("Name:", "DOB:", "Address:", "Phone:")
    raw = spark.read.parquet(f"{mid_dir}/notes.parquet").select("note_id", "text").collect()
    want = {r.note_id: any(label not in r.text for label in labels) for r in raw}
    assert {r.note_id: r.incomplete for r in note_redact(spark, mid_dir).collect()} == want
    assert 0 < sum(want.values()) < len(want)


def test_rank_edges_keep_every_distinct_value(spark):
    from pyspark.sql import functions as F

    from wardline.plans.evaluation import quantile_edges_kept

    edges = spark.range(1).select(F.transform(F.sequence(F.lit(0), F.lit(1999)), lambda i: i.cast("double")).alias("e"))
    assert edges.select(F.size(quantile_edges_kept(F.col("e"))).alias("n")).first().n == 2000


def test_packed_series_hold_plain_decimals(spark):
    from wardline.sources.series import pack_regular

    rows = spark.createDataFrame([(1, "e", "f", 1, i, v) for i, v in enumerate([12.0, 12345678.0, 0.0005, None, 84.5])],
                                 "request_id long, entity string, feature string, cell_id long, step int, value double")
    assert pack_regular(rows).first().cell == "12.0\t12345678.0\t0.0005\t\t84.5"


def test_folders_differ_between_inputs_and_not_between_working_folders(spark, tmp_path, monkeypatch):
    def place(source):
        return output_path(spark, "t", source)

    assert place("/d/a_b") != place("/d/a/b")
    before = place("s3a://bucket/in")
    monkeypatch.chdir(tmp_path)
    assert place("s3a://bucket/in") == before
    assert place("/d/a/") == place("/d/a")


def test_ranks_per_model_match_numpy(spark, small_dir):
    rows = evaluation.quantile_rank_approx(spark, small_dir).join(
        evaluation.valid_scores(spark, small_dir).select("score_id", "score"), "score_id").toPandas()
    for _, part in rows.groupby("model_name"):
        edges = np.quantile(part["score"], [k / 100 for k in range(1, 100)])
        want = 1 + np.searchsorted(edges, part["score"], "right")
        assert (want != part["rank"]).mean() <= 0.01


def test_clusters_are_a_fixed_point(spark, small_dir):
    found = features.cluster_kmeans(spark, small_dir)
    z = features.standardized_vitals(spark, small_dir).join(found, ["encounter_id", "snapshot_hour"]).toPandas()
    x = z[features.SF.VITALS].to_numpy()
    centres = np.stack([x[z["cluster"] == i].mean(axis=0) for i in range(4)])
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert np.allclose(distance[np.arange(len(x)), z["cluster"]], distance.min(axis=1))


@pytest.mark.parametrize("word, stem", [("caresses", "caress"), ("ponies", "poni"), ("hopping", "hop"), ("running", "run"),
                                        ("relational", "relat"), ("generously", "generous"), ("sky", "sky"), ("cried", "cri")])
def test_known_stems(word, stem):
    assert stem_of(word) == stem
