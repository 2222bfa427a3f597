"""Session construction and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "wardline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    On a cluster, pass ``master=None`` and let spark-submit decide; the shuffle
    partition count should then be sized to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# The JVM runs a method of more bytes than this interpreted, many times slower.
COMPILED_BYTES = "8000"


def compiled_rows(job: Callable) -> Callable:
    """Let the JVM compile the code that Spark generates for the actions of ``job(spark, ...)``.

    One method per stage gets too long for rows of some fifty model inputs. Above the
    limit, Spark evaluates the same expressions in several methods.
    """
    name = "spark.sql.codegen.hugeMethodLimit"

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(name)
        spark.conf.set(name, COMPILED_BYTES)
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(name, before)

    return run


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh folder of its own, since
    there every task runs on the same machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="wardline-")
        sc.setCheckpointDir(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def output_path(spark: SparkSession, table: str, source: str) -> str:
    """A stable location under the shared folder for ``table`` derived from ``source``.

    The same inputs always map to the same folder, so a rerun overwrites its own
    earlier output instead of adding to it; a hash of the whole path keeps inputs
    with similar names apart. Paths with a scheme do not depend on the working folder.
    """
    full = source.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source) else os.path.abspath(source)
    name = re.sub(r"[^0-9A-Za-z]+", "_", full).strip("_")[-60:]
    tag = f"{name}-{hashlib.sha256(full.encode()).hexdigest()[:16]}"
    return f"{shared_dir(spark)}/wardline/{table}/{tag}"
