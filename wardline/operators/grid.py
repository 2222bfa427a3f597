"""Neighbours in a space of few dimensions, found through a grid.

Points are distinct coordinates with a weight, the number of rows there, so the work
follows the resolution of the measurements and not the number of rows. A search within
a radius looks at the cells next to a point's own, with the radius as the cells' side.

Queries are repeated once per cell around them, and tables of pairs take far less room
on disk than in memory. Spark cannot tell their size in advance, so joins with them are
always merge joins: none of them is gathered on the driver to be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.graph import Keep, components


def _cell(dims: Sequence[str], side: float) -> Column:
    """One number per cell; the next cell in a dimension is always the same number away."""
    return sum((F.floor(F.col(d) / side) * F.lit(_stride(len(dims), i)) for i, d in enumerate(dims)), F.lit(0).cast("long"))


def _stride(n: int, i: int) -> int:
    return 1 << (60 // n) * i


def within(queries: DataFrame, points: DataFrame, dims: Sequence[str], radius: float, by: Sequence[str] = ()) -> DataFrame:
    """All pairs of ``queries`` and ``points`` at most ``radius`` apart, with their ``distance``.

    Columns of ``queries`` get the prefix ``q_``. Only rows that agree in ``by`` meet.
    """
    n = len(dims)
    around = [sum(step * _stride(n, i) for i, step in enumerate(steps)) for steps in product((-1, 0, 1), repeat=n)]
    asked = (queries.withColumn("cell", _cell(dims, radius))
             .select(*[F.col(c).alias(f"q_{c}") for c in queries.columns],
                     F.explode(F.array(*[F.col("cell") + F.lit(a) for a in around])).alias("cell")))
    placed = points.withColumn("cell", _cell(dims, radius))
    same = [F.col(f"q_{c}") == F.col(c) for c in by]
    met = asked.join(placed.hint("merge"), [asked["cell"] == placed["cell"], *same]).drop("cell")
    squares = sum(((F.col(f"q_{d}") - F.col(d)) * (F.col(f"q_{d}") - F.col(d)) for d in dims), F.lit(0.0))
    return met.where(squares <= radius * radius).withColumn("distance", F.sqrt(squares))


def nearest(queries: DataFrame, points: DataFrame, dims: Sequence[str], rows: int, keep: Keep,
            by: Sequence[str] = (), start: float = 0.125) -> DataFrame:
    """Each query's nearest points that together hold at least ``rows`` rows, all ties included.

    Distances are compared to nine places, so that rounding does not part ties.
    Both tables have a unique ``point``; ``points`` have a ``weight``. The search starts
    within ``start`` and doubles the radius for the queries that found too few rows, so
    crowded places never look far. A query that finds fewer in all gets what there is.
    """
    ends = [f(d) for d in dims for f in (F.min, F.max)]
    low_high = [t.agg(*ends).first() for t in (queries, points)]
    spans = [max(r[i + 1] or 0.0 for r in low_high) - min(r[i] or 0.0 for r in low_high) for i in range(0, len(ends), 2)]
    widest, found, left, radius = math.hypot(*spans), [], queries, start
    while True:
        last = radius > widest
        ranked = Window.partitionBy("q_point").orderBy("distance")  # its frame takes in equal distances
        reach = F.min(F.when(F.col("held") >= rows, F.col("distance"))).over(Window.partitionBy("q_point"))
        if last:
            reach = F.coalesce(reach, F.lit(math.inf))
        near = (within(left, points, dims, radius, by).withColumn("distance", F.round("distance", 9))
                .withColumn("held", F.sum("weight").over(ranked))
                .withColumn("reach", reach).where("distance <= reach").drop("held", "reach"))
        found.append(keep(near, f"within={radius}"))
        left = left.join(found[-1].select(F.col("q_point").alias("point")).hint("merge"), "point", "left_anti")
        if last or left.isEmpty():
            break
        radius *= 2
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def dense_regions(points: DataFrame, dims: Sequence[str], radius: float, least: int, keep: Keep) -> DataFrame:
    """Density clusters of ``points`` (point, weight, dims): point, core and cluster, null for noise.

    A point is core if at least ``least`` rows lie within ``radius``. Core points that are
    near each other share a cluster, named by one of its cells; another point near core
    points joins one of theirs and lists them all in ``clusters``.

    Points in a cell whose diagonal is the radius are all near each other. A cell with
    ``least`` rows needs no counting, and cells are linked rather than points: first
    through one point each, then, between what is still apart, through every core point.
    """
    placed = points.withColumn("home", _cell(dims, radius / math.sqrt(len(dims))))
    crowd = F.sum("weight").over(Window.partitionBy("home"))
    placed = keep(placed.withColumn("core", crowd >= least), "cells")
    counted = (within(placed.where("NOT core"), points, dims, radius).groupBy(F.col("q_point").alias("point"))
               .agg((F.sum("weight") >= least).alias("counted")))
    placed = keep(placed.join(counted, "point", "left").withColumn("core", F.coalesce("counted", "core")).drop("counted"), "core")
    core = placed.where("core").select("point", "home", *dims)

    one = core.groupBy("home").agg(F.min_by(F.struct(*dims), "point").alias("p")).select("home", "p.*")
    ties = within(one, one, dims, radius).groupBy("q_home").agg(F.min("home").alias("first"), F.max("home").alias("last"))
    ties = ties.select(F.col("q_home").alias("a"), F.explode(F.array("first", "last")).alias("b"))
    core = keep(_joined(core.withColumn("cluster", F.col("home")), ties, keep, "one_point"), "parts")

    largest = core.groupBy("cluster").count().orderBy(F.desc("count")).first()
    apart = core.where(F.col("cluster") != (largest["cluster"] if largest else 0))
    links = within(apart, core, dims, radius).where("q_cluster != cluster").select(F.col("q_cluster").alias("a"), F.col("cluster").alias("b"))
    core = keep(_joined(core, links.distinct(), keep, "all_points"), "clusters")

    border = (within(placed.where("NOT core").select("point", *dims), core, dims, radius).groupBy(F.col("q_point").alias("point"))
              .agg(F.collect_set("cluster").alias("clusters")))
    inner = core.select("point", F.array("cluster").alias("clusters"))
    return placed.select("point", "core").join(inner.unionByName(border), "point", "left")


def _joined(core: DataFrame, links: DataFrame, keep: Keep, step: str) -> DataFrame:
    """Rename the clusters that ``links`` connect to the smallest of them."""
    names = components(links, lambda df, name: keep(df, f"{step}/{name}"))
    return (core.join(names.withColumnRenamed("node", "cluster"), "cluster", "left")
            .withColumn("cluster", F.coalesce("component", "cluster")).drop("component"))
