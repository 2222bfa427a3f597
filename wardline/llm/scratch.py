"""Intermediate tables in the folder that the whole cluster shares.

Writing a table cuts its lineage: a lost executor costs a reread, not a rerun of
all earlier steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardline.session import shared_dir


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own under the shared folder and read it back."""
    return _written(df, _new_folder(df.sparkSession, name))


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like ``kept``, for tables that nothing reads after the ``with`` block; they are removed at its end."""
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(_new_folder(spark, name))
        return _written(df, made[-1])

    try:
        yield keep
    finally:
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
