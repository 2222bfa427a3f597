"""The labelled feature table that every model job trains and scores on.

Current snapshots are hash-partitioned on encounter_id once; the trailing
windows and the label join both reuse that partitioning, so building the table
costs one shuffle of the snapshot feed plus one of the (much smaller) outcome
feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import current as C
from wardline.operators import snapshot_features as SF
from wardline.sources.tables import read_table

KEY = SF.KEY
FEATURES = list(SF.FEATURE_COLUMNS)
# The features a scoring request can supply: those cleaned from its fields alone.
REQUEST_FEATURES = ["blood_pressure_sys", "blood_pressure_dia", "pulse", "respirations", "spo2",
                    "albumin", "base_excess", "wbc", "glucose", "age", "avpu_code",
                    "iv_device_code", "temp_f", "weight_lb"]
# Rows that a fit's task takes where the table has more than enough for every core.
ROWS_PER_TASK = 500_000
# Snapshots before this hour train the models; later ones are held out.
TRAIN_END = "2026-09-01 00:00:00"


def is_train(ts: str = "snapshot_hour"):
    return F.col(ts) < F.lit(TRAIN_END).cast("timestamp_ntz")


def feature_rows(spark: SparkSession, base: str, keep: list[str] | None = None,
                 raw_extra: dict | None = None) -> DataFrame:
    """Model features of every current snapshot, keyed by (encounter_id, snapshot_hour).

    ``keep`` names raw columns to carry along; ``raw_extra`` adds columns
    computed from the raw current row (name -> expression), carried too.
    """
    cur = C.current_snapshots(read_table(spark, base, "snapshots"), by_encounter=True)
    if raw_extra:
        cur = cur.withColumns(raw_extra)
    return SF.feature_table(cur, (keep or []) + list(raw_extra or {}))


def for_fit(rows: DataFrame) -> DataFrame:
    """``rows`` of a persisted table in as few partitions as keep every core busy.

    A fit reads its rows hundreds of times and starts a task per partition each time. With
    the many partitions of a shuffle, starting tasks takes longer than the work in them.
    Rows in few partitions are returned as they are: random draws of a fit follow their order.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(2 * cores, -(-rows.count() // ROWS_PER_TASK))
    return rows.coalesce(tasks) if tasks < rows.rdd.getNumPartitions() else rows


def labelled_features(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    """Features plus the 24-hour death ``label`` and ``split`` ('train' or 'test')."""
    feats = feature_rows(spark, base, keep)
    lab = C.attach_labels(feats, read_table(spark, base, "outcomes")).drop("hours_to_death")
    return lab.withColumn("split", F.when(is_train(), "train").otherwise("test"))
