"""Collapse resent and corrected feed rows to the current version of each key.

Snapshots arrive resent whole, corrected under a new id, late and out of order.
The current row of an (encounter_id, snapshot_hour) is the one received last,
ties going to the larger snapshot_id, so the result does not depend on file or
arrival order. Outcomes are merged the same way per encounter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_KEY = ["encounter_id", "snapshot_hour"]


def current_snapshots(snapshots: DataFrame, by_encounter: bool = True) -> DataFrame:
    """One row per (encounter_id, snapshot_hour): the latest received, ties to the larger id.

    With ``by_encounter`` the rows are hash-partitioned on encounter_id first, so
    later per-encounter windows (trailing extrema, lags, pair distances) reuse
    this shuffle instead of adding their own. An encounter holds at most one row
    per hour of stay, so no partition can grow with the table.
    """
    if by_encounter:
        snapshots = snapshots.repartition("encounter_id")
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("received_ts").desc(),
                                                  F.col("snapshot_id").desc())
    return (snapshots.withColumn("_version", F.row_number().over(w))
            .filter(F.col("_version") == 1).drop("_version"))


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """The current snapshot row of every key plus n_versions and n_rows counts.

    Done as one aggregation: ``max_by`` over (received_ts, snapshot_id) picks the
    current row while partial aggregation collapses resends before the shuffle.
    """
    cols = [c for c in snapshots.columns if c not in SNAPSHOT_KEY]
    order = F.struct("received_ts", "snapshot_id")
    agg = (snapshots.groupBy(*SNAPSHOT_KEY)
           .agg(F.max_by(F.struct(*cols), order).alias("_row"),
                F.count_distinct("snapshot_id").alias("n_versions"),
                F.count(F.lit(1)).alias("n_rows")))
    return agg.select(*SNAPSHOT_KEY, "_row.*", "n_versions", "n_rows")


def _outcome_order():
    return [F.col("recorded_ts").desc(),
            (F.upper(F.trim(F.col("source"))) == "CORRECTION").desc(),
            F.col("death_ts").desc_nulls_last()]


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per encounter: latest recorded_ts, then a CORRECTION row, then the later death_ts.

    Adds ``disposition`` trimmed and upper-cased, ``died`` and the encounter's
    ``n_rows``.
    """
    w = Window.partitionBy("encounter_id").orderBy(*_outcome_order())
    n = F.count(F.lit(1)).over(Window.partitionBy("encounter_id"))
    disp = F.upper(F.trim(F.col("disposition")))
    return (outcomes.withColumn("_rn", F.row_number().over(w)).withColumn("n_rows", n)
            .filter(F.col("_rn") == 1)
            .select("encounter_id", disp.alias("disposition"),
                    ((disp == "EXPIRED") | F.col("death_ts").isNotNull()).alias("died"),
                    "death_ts", "recorded_ts", "n_rows"))


def micros_between(start, end):
    """Microseconds from ``start`` to ``end``; exact for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(col):
    """Microseconds since 1970-01-01 of a zone-less timestamp, for numeric windows."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def death_within(hour_col, death_col, hours: int = 24):
    """1 when death falls in (hour, hour + ``hours``], else 0 (null death included)."""
    h, d = F.col(hour_col), F.col(death_col)
    inside = (d > h) & (d <= h + F.make_dt_interval(F.lit(0), F.lit(hours)))
    return F.when(inside, 1).otherwise(0).cast("int")


def attach_labels(df: DataFrame, outcomes: DataFrame, hour_col: str = "snapshot_hour",
                  horizon_hours: int = 24) -> DataFrame:
    """Add ``label`` (death within the horizon after ``hour_col``) and ``hours_to_death``.

    Outcomes are first reduced to one current row per encounter; rows of
    encounters without an outcome keep label 0. The join is an equi-join on
    encounter_id, left to the planner (sort-merge at scale, broadcast when AQE
    measures the outcome side as small).
    """
    cur = current_outcomes(outcomes).select("encounter_id", F.col("death_ts").alias("_death_ts"))
    j = df.join(cur, "encounter_id", "left")
    hours = micros_between(F.col(hour_col), F.col("_death_ts")) / 3.6e9
    return (j.withColumn("label", death_within(hour_col, "_death_ts", horizon_hours))
            .withColumn("hours_to_death", hours.cast("double")).drop("_death_ts"))


def scored_set(score_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored scores with a real value, each labelled with death within 24 h of its hour."""
    valid = score_log.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return attach_labels(valid, outcomes).drop("hours_to_death")
