"""Jobs that look at a snapshot's neighbours in the space of vital signs.

Equal vital signs are merged into weighted points first. How many points there are
depends on the resolution of the measurements, so these jobs stay small as rows grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import measure as M
from wardline.operators import grid
from wardline.operators import snapshot_features as SF
from wardline.operators.current import epoch_micros
from wardline.operators.graph import Keep
from wardline.operators.ordered import row_index
from wardline.plans import features as FE
from wardline.session import output_path
from wardline.sources import store

KEY, VITALS = FE.KEY, SF.VITALS
SCALED = [f"z_{v}" for v in VITALS]


def _keeper(spark: SparkSession, base: str, job: str) -> Keep:
    return lambda df, name: store.publish(df, output_path(spark, f"{job}/{name}", base))


def _vitals(spark: SparkSession, base: str) -> DataFrame:
    """Current snapshots' vital signs as numbers, null where missing."""
    temp_f, _ = M.clean_temperature("temperature")
    return FE.current(spark, base).select(*KEY, *[M.clean_numeric(c).alias(c) for c in VITALS[:3]],
                                          F.round(temp_f, 2).alias("temp_f"))


def _spread(rows: DataFrame) -> dict[str, float]:
    """Each vital sign's standard deviation, 1 where it does not vary."""
    row = rows.agg(*[F.stddev_pop(v).alias(v) for v in VITALS]).first()
    return {v: row[v] or 1.0 for v in VITALS}


def _points(rows: DataFrame, keep: Keep, **more) -> DataFrame:
    """Distinct vital signs with the number of rows that have them, standardised and numbered."""
    spread = _spread(rows)
    points = rows.groupBy(*VITALS).agg(F.count("*").alias("weight"), *[c.alias(name) for name, c in more.items()])
    return keep(points.withColumns({z: F.col(v) / spread[v] for z, v in zip(SCALED, VITALS)})
                .withColumn("point", F.monotonically_increasing_id()), "points")


def cluster_density(spark: SparkSession, base: str, radius: float = 0.5, least: int = 5) -> DataFrame:
    """Dense regions of standardised vital signs: each complete snapshot's cluster, -1 for noise.

    A snapshot is core if at least ``least`` snapshots, itself included, lie within
    ``radius``. Clusters are numbered by their first core snapshot; a snapshot at the
    edge of several gets the lowest number.
    """
    keep = _keeper(spark, base, "cluster_density")
    rows = keep(_vitals(spark, base).dropna(subset=VITALS), "rows")
    points = _points(rows, keep, first=F.min(F.struct("snapshot_hour", "encounter_id")))
    found = keep(grid.dense_regions(points.select("point", "weight", *SCALED), SCALED, radius, least, keep), "regions")

    starts = (found.where("core").join(points.select("point", "first"), "point")
              .groupBy(F.col("clusters")[0].alias("name")).agg(F.min("first").alias("first"))
              .select("name", "first.*").withColumn("since", epoch_micros("snapshot_hour")))
    numbers = row_index(starts, [], ["since", "encounter_id"], key="since", name="number").select("name", "number")
    named = (found.select("point", "core", F.explode_outer("clusters").alias("name")).join(numbers, "name", "left")
             .groupBy("point", "core").agg(F.coalesce(F.min("number"), F.lit(-1)).cast("long").alias("cluster")))
    placed = points.select("point", *VITALS).join(named, "point").drop("point")
    return rows.join(placed, VITALS).select(*KEY, "cluster", "core")


def outlier_scores(spark: SparkSession, base: str, neighbours: int = 20) -> DataFrame:
    """Local outlier factor of every complete snapshot over standardised vital signs.

    The factor compares how crowded a snapshot's neighbours are with how crowded it is
    itself: near 1 inside a region of even density, well above 1 for an outlier. Its
    neighbours are the other snapshots up to the distance of the ``neighbours``-th, ties
    included. ``distance`` is that distance, in standard deviations.
    """
    keep = _keeper(spark, base, "outlier_scores")
    rows = keep(_vitals(spark, base).dropna(subset=VITALS), "rows")
    points = _points(rows, keep)
    asked = points.select("point", *SCALED)
    # A snapshot finds itself too, hence one row more, and one row less at its own point.
    near = grid.nearest(asked, points.select("point", "weight", *SCALED), SCALED, neighbours + 1, keep)
    near = (near.select(F.col("q_point").alias("point"), F.col("point").alias("other"), "distance",
                        (F.col("weight") - (F.col("q_point") == F.col("point")).cast("int")).alias("weight")).where("weight > 0"))
    reach = near.groupBy("point").agg(F.max("distance").alias("reach"))
    spread = F.sum(F.col("weight") * F.greatest("distance", "other_reach")) / F.sum("weight")
    density = keep(near.join(reach.toDF("other", "other_reach").hint("merge"), "other").groupBy("point")
                   .agg((1 / (spread + 1e-10)).alias("density")).join(reach, "point"), "density")
    factor = F.sum(F.col("weight") * F.col("other_density")) / F.sum("weight")
    others = density.select(F.col("point").alias("other"), F.col("density").alias("other_density"))
    scores = (near.join(others.hint("merge"), "other")
              .groupBy("point").agg(factor.alias("around")).join(density, "point")
              .select("point", (F.col("around") / F.col("density")).alias("outlier_factor"), F.col("reach").alias("distance")))
    placed = points.select("point", *VITALS).join(scores, "point", "left").drop("point")
    return rows.join(placed, VITALS).select(*KEY, "outlier_factor", "distance")


def impute_knn(spark: SparkSession, base: str, neighbours: int = 5) -> DataFrame:
    """Fill missing vital signs with the mean over the nearest complete snapshots.

    Distance counts the vital signs that the snapshot has, in standard deviations. The
    nearest are all complete snapshots up to the distance of the ``neighbours``-th. A
    snapshot without any vital sign gets the means. ``imputed`` lists the filled columns.
    """
    keep = _keeper(spark, base, "impute_knn")
    missing = F.filter(F.array(*[F.when(F.col(v).isNull(), F.lit(v)) for v in VITALS]), lambda v: v.isNotNull())
    rows = keep(_vitals(spark, base).withColumn("imputed", missing), "rows")
    complete = rows.where(F.size("imputed") == 0)
    spread = _spread(complete)

    # One space per set of missing columns; there these are 0 for all, and equal donors merge.
    patterns = [[v for i, v in enumerate(VITALS) if bits >> i & 1] for bits in range(1, 1 << len(VITALS))]
    spaces = F.explode(F.array(*[F.array(*[F.lit(v) for v in p]) for p in patterns])).alias("imputed")

    def scaled(df: DataFrame) -> DataFrame:
        return df.withColumns({z: F.when(F.array_contains("imputed", v), 0.0).otherwise(F.col(v) / spread[v])
                               for z, v in zip(SCALED, VITALS)})

    merged = complete.groupBy(*VITALS).agg(F.count("*").alias("rows"))
    donors = (scaled(merged.select(*VITALS, "rows", spaces)).groupBy("imputed", *SCALED)
              .agg(F.sum("rows").alias("weight"), *[F.sum(F.col(v) * F.col("rows")).alias(f"sum_{v}") for v in VITALS]))
    donors = keep(donors.withColumn("point", F.monotonically_increasing_id()), "donors")
    asked = rows.where(F.size("imputed") > 0).select("imputed", *VITALS).distinct()
    asked = keep(scaled(asked).withColumn("point", F.monotonically_increasing_id()), "asked")
    near = grid.nearest(asked.select("point", "imputed", *SCALED), donors, SCALED, neighbours, keep, by=["imputed"])
    fills = near.groupBy(F.col("q_point").alias("point")).agg(
        *[(F.sum(f"sum_{v}") / F.sum("weight")).alias(f"fill_{v}") for v in VITALS])
    fills = asked.join(fills, "point").select(*[F.col(v).alias(f"at_{v}") for v in VITALS], *[f"fill_{v}" for v in VITALS])
    same = [F.col(v).eqNullSafe(F.col(f"at_{v}")) for v in VITALS]
    return (rows.join(fills, same, "left")
            .select(*KEY, *[F.coalesce(v, f"fill_{v}").alias(v) for v in VITALS], "imputed"))
