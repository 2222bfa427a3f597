"""Writing job outputs: plain overwrite tables and versioned keyed tables.

A versioned table keeps each merge as a new numbered folder and readers take the
newest complete one, so a merge that stops half-way leaves the previous version
readable and a rerun produces the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet; a rerun replaces it whole."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed ``v=NNNNNN`` folder under ``path``, or None."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    best = None
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done) and (best is None or name > best):
                best = name
    return f"{path.rstrip('/')}/{best}" if best else None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version under ``path`` and return its folder."""
    spark = df.sparkSession
    cur = latest_version(spark, path)
    n = int(cur.rsplit("v=", 1)[1]) + 1 if cur else 1
    target = f"{path.rstrip('/')}/v={n:06d}"
    df.write.mode("overwrite").parquet(target)
    return target


def publish(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next complete version under ``path`` and return that version.

    A DataFrame returned by an earlier run keeps reading its own version, so
    rerunning a job never pulls files from under a reader; readers that want
    the newest table use ``latest_version``. Old versions stay until a
    retention policy removes them.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    target = write_version(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(target)
