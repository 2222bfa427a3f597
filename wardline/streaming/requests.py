"""Unpacking scoring requests as they arrive.

The stream reads request files as they land, applies the same stateless
unpacking as the batch job, and writes each micro-batch into its own folder
named by batch id with overwrite. A restart from the checkpoint replays an
unfinished batch into the same folder, so no row is ever written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.sources import payload
from wardline.sources.tables import SCHEMAS


def request_stream(spark: SparkSession, folder: str, pattern: str = "*",
                   max_files: int = 1) -> DataFrame:
    """A stream over the Parquet tables in ``folder`` whose names match ``pattern``.

    A table may be one file or a folder of part files.
    Files are taken oldest first, ``max_files`` per micro-batch.
    """
    return (spark.readStream.schema(SCHEMAS["requests"]).option("maxFilesPerTrigger", max_files)
            .parquet(f"{folder}/{{{pattern}}}"))


def unpack_stream(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the unpacking stream; returns the running query.

    Accepted rows go to ``out_dir/rows/batch=N`` and rejects to
    ``out_dir/rejects/batch=N``; both writes overwrite, so they are idempotent.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = payload.parse_bodies(batch).cache()
        payload.unpack_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")
        payload.rejected(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        parsed.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_unpacked(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows the stream has written, without the batch folder column."""
    df = spark.read.parquet(f"{out_dir}/rows")
    return df.drop("batch")
