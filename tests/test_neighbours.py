"""Density clusters, outlier factors and neighbour fills against NumPy versions that compare all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardline.operators import grid
from wardline.plans import neighbours as N

KEY = ["encounter_id", "snapshot_hour"]


@pytest.fixture(scope="module")
def vitals(spark, small_dir) -> pd.DataFrame:
    return N._vitals(spark, small_dir).toPandas().sort_values(["snapshot_hour", "encounter_id"]).reset_index(drop=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def scaled(rows: pd.DataFrame) -> np.ndarray:
    x = rows[N.VITALS].to_numpy(float)
    return x / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))


def clusters(z: np.ndarray, radius: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels in the order of the rows' first core member, by a plain search from row to row."""
    near = distances(z, z) <= radius
    core = near.sum(axis=1) >= least
    label, number = np.full(len(z), -1), 0
    for i in np.flatnonzero(core):
        if label[i] < 0:
            label[i], open_rows = number, [i]
            while open_rows:
                for j in np.flatnonzero(near[open_rows.pop()] & core & (label < 0)):
                    label[j] = number
                    open_rows.append(j)
            number += 1
    for i in np.flatnonzero(~core):
        label[i] = min(label[near[i] & core], default=-1)
    return label, core


@pytest.mark.parametrize(("radius", "least"), [(0.5, 5), (0.3, 3)])
def test_density_clusters_match_all_pairs(spark, small_dir, vitals, radius, least):
    rows = vitals.dropna().reset_index(drop=True)
    label, core = clusters(scaled(rows), radius, least)
    got = N.cluster_density(spark, small_dir, radius, least).toPandas()
    got = rows[KEY].merge(got, on=KEY)
    assert len(got) == len(rows) and label.max() > 2
    assert (got["core"].to_numpy() == core).all()
    assert (got["cluster"].to_numpy() == label).all()


def test_outlier_factors_match_all_pairs(spark, small_dir, vitals):
    rows, k = vitals.dropna().reset_index(drop=True), 20
    d = distances(scaled(rows), scaled(rows)).round(9)
    np.fill_diagonal(d, np.inf)
    reach = np.sort(d, axis=1)[:, k - 1]
    near = d <= reach[:, None]
    sizes = near.sum(axis=1)
    density = 1 / (np.where(near, np.maximum(d, reach[None, :]), 0).sum(axis=1) / sizes + 1e-10)
    want = (near @ density) / sizes / density
    got = rows[KEY].merge(N.outlier_scores(spark, small_dir).toPandas(), on=KEY)
    assert len(got) == len(rows)
    assert np.allclose(got["distance"], reach) and np.allclose(got["outlier_factor"], want)


def test_neighbour_fills_match_all_pairs(spark, small_dir, vitals):
    complete = vitals.dropna()
    donors, spread = complete[N.VITALS].to_numpy(float), complete[N.VITALS].to_numpy(float).std(axis=0)
    got = vitals.merge(N.impute_knn(spark, small_dir).toPandas(), on=KEY, suffixes=("_raw", ""))
    assert len(got) == len(vitals) and not got[N.VITALS].isna().any().any()
    raw, filled = (got[[v + s for v in N.VITALS]].to_numpy(float) for s in ("_raw", ""))
    has = ~np.isnan(raw)
    assert (filled[has] == raw[has]).all() and (~has).sum() > 100
    for i in np.flatnonzero(~has.all(axis=1)):
        d = np.sqrt((((donors - raw[i]) / spread)[:, has[i]] ** 2).sum(axis=1)).round(9)
        mean = donors[d <= np.sort(d)[4]].mean(axis=0)
        assert np.allclose(filled[i][~has[i]], mean[~has[i]])
        assert list(got["imputed"][i]) == [v for v, known in zip(N.VITALS, has[i]) if not known]


def test_few_rows_find_what_there_is(spark, tmp_path):
    numbers = iter(range(1000))

    def keep(df, name):
        path = f"{tmp_path}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    points = spark.createDataFrame([(1, 2, 0.0, 0.0), (2, 1, 3.0, 4.0), (3, 1, 100.0, 0.0)], "point long, weight long, x double, y double")
    near = grid.nearest(points.select("point", "x", "y"), points, ["x", "y"], 3, keep, start=4.0)
    got = sorted((r.q_point, r.point, r.distance) for r in near.collect())
    assert got == [(1, 1, 0.0), (1, 2, 5.0), (2, 1, 5.0), (2, 2, 0.0), (3, 1, 100.0), (3, 2, pytest.approx(97.0824)), (3, 3, 0.0)]
    assert [r.point for r in grid.dense_regions(points, ["x", "y"], 5.0, 3, keep).where("core").orderBy("point").collect()] == [1, 2]
    assert grid.dense_regions(points.where("false"), ["x", "y"], 5.0, 3, keep).count() == 0


def test_repeated_queries_are_not_broadcast(spark, capsys):
    """A query is repeated for every cell around it, so even a small table can outgrow the driver."""
    points = spark.range(10).select(F.col("id").alias("point"), F.col("id").cast("double").alias("x"))
    grid.within(points, points, ["x"], 1.0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
