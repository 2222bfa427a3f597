"""Distributed running totals, row numbers and exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from wardline.operators.ordered import exact_quantiles, row_index, running_totals


def test_row_index_is_a_dense_order_per_group(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), float(v), i) for i, (g, v) in
            enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 40, 500)))]
    df = spark.createDataFrame(rows, "g int, v double, id int").repartition(7)
    got = row_index(df, ["g"], ["v", "id"], key="v").toPandas()
    for g, part in got.groupby("g"):
        want = part.sort_values(["v", "id"]).reset_index(drop=True)
        assert list(want["idx"]) == list(range(len(want)))


def test_running_totals_match_cumsum(spark):
    rng = np.random.default_rng(2)
    vals = rng.integers(0, 100, 300)
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(vals)], "k long, v long")
    got = running_totals(df, [], ["k"], {"s": df["v"]}, key="k").orderBy("k").toPandas()
    assert list(got["s"]) == list(np.cumsum(vals))


@pytest.mark.parametrize("probs", [[0.5], [0.01, 0.25, 0.5, 0.75, 0.99], [0.0, 1.0], [1 / 3, 2 / 3]])
def test_exact_quantiles_interpolate_like_numpy(spark, probs):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=400) * 10, 1)  # many ties
    rows = [(int(i % 2), float(v)) for i, v in enumerate(vals)] + [(0, None), (1, float("nan"))]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "x", probs, "q").collect()}
    for g in (0, 1):
        xs = np.array([v for i, v in enumerate(vals) if i % 2 == g])
        assert np.allclose(got[g], np.quantile(xs, probs))


def test_exact_quantiles_single_value_and_empty_group(spark):
    df = spark.createDataFrame([(0, 5.0), (1, None)], "g int, x double")
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "x", [0.5], "q").collect()}
    assert got == {0: [5.0]}
