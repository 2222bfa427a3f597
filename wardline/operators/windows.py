"""Per-encounter ordered windows: trailing extrema, lag windows and pair distances.

Every window partitions by encounter_id. An encounter holds one current row per
hour of its stay, so a window partition is bounded by the length of a stay and
never by the size of the table or of a hot department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.current import epoch_micros

HOUR_MICROS = 3_600_000_000


def trailing_extrema(df: DataFrame, values: dict[str, str], spans_hours=(8, 24, 48),
                     entity: str = "encounter_id", ts: str = "snapshot_hour") -> DataFrame:
    """Add ``{min|max}_{alias}_{h}h`` over the entity's rows with time in (t - h, t].

    ``values`` maps an output alias to a numeric column. Nulls are ignored and a
    window without values gives null. All spans share one partitioning and one
    sort, so Spark evaluates them in a single window operator.
    """
    key = epoch_micros(ts)
    df = df.withColumn("_t", key)
    cols = []
    for agg in ("min", "max"):
        for alias, col in values.items():
            for h in spans_hours:
                w = (Window.partitionBy(entity).orderBy("_t")
                     .rangeBetween(-(h * HOUR_MICROS - 1), 0))
                fn = F.min if agg == "min" else F.max
                cols.append(fn(F.col(col)).over(w).alias(f"{agg}_{alias}_{h}h"))
    return df.select("*", *cols).drop("_t")


def lag_windows(df: DataFrame, value: str, n_past: int = 2, n_ahead: int = 2,
                entity: str = "encounter_id", order: str = "snapshot_hour") -> DataFrame:
    """Add ``past`` (the ``n_past`` previous values, oldest first) and ``ahead``
    (the current value and the next ``n_ahead - 1``), by row position.

    Rows without a full window, or whose window holds a null, are dropped.
    """
    w = Window.partitionBy(entity).orderBy(order)
    past = [F.lag(value, k).over(w) for k in range(n_past, 0, -1)]
    ahead = [F.col(value)] + [F.lead(value, k).over(w) for k in range(1, n_ahead)]
    n_before = F.row_number().over(w) - 1
    n_after = F.count(F.lit(1)).over(Window.partitionBy(entity)) - F.row_number().over(w)
    out = df.select("*", F.array(*past).alias("past"), F.array(*ahead).alias("ahead"),
                    n_before.alias("_nb"), n_after.alias("_na"))
    full = (F.col("_nb") >= n_past) & (F.col("_na") >= n_ahead - 1)
    no_null = ~F.exists(F.concat("past", "ahead"), lambda x: x.isNull())
    return out.filter(full & no_null).drop("_nb", "_na")


def pair_distances(df: DataFrame, features: list[str], entity: str = "encounter_id",
                   order: str = "snapshot_hour") -> DataFrame:
    """Euclidean distance between each row and the entity's previous row.

    Adds ``prev_hour`` and ``distance`` (null when any feature is null in either
    row). The first row of an entity is not paired.
    """
    w = Window.partitionBy(entity).orderBy(order)
    sq = [F.pow(F.col(c) - F.lag(c, 1).over(w), 2) for c in features]
    total = sq[0]
    for s in sq[1:]:
        total = total + s
    return (df.select("*", F.lag(order, 1).over(w).alias("prev_hour"),
                      F.sqrt(total).alias("distance"))
            .filter(F.col("prev_hour").isNotNull()))
