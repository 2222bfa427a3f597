"""A uniform shuffle of a table into shards of exact sizes.

Rows are dealt to parts by hash. A communication matrix says how many rows each part
sends to each shard: multivariate hypergeometric counts, as a uniform shuffle of all
rows would give them, drawn so that every shard ends with exactly its size. Each part
permutes its rows and sends that many of them on. Each shard permutes what it received.

Permutations follow seeded hashes of the whole row, so reruns agree, also after a lost
executor. Shard sizes differ by one row at most. Rows that are equal in every column are
interchangeable. The driver holds one count per part and shard. An empty table gives
empty shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.scratch import kept

SHARDS = 8
ROWS_PER_PART = 50_000
EXACT_DRAW = 1_000_000_000  # NumPy draws hypergeometric counts below this many rows


def _drawn(rng: np.random.Generator, good: int, bad: int, picks: int) -> int:
    """How many of ``picks`` rows, taken from ``good + bad`` without return, are good."""
    total = good + bad
    if total < EXACT_DRAW or not good or not bad:
        return int(rng.hypergeometric(good, bad, picks)) if good and bad else min(good, picks)
    spread = (picks * good / total * (bad / total) * (total - picks) / (total - 1)) ** 0.5
    return int(min(good, picks, max(0, picks - bad, round(rng.normal(picks * good / total, spread)))))


def communication_matrix(parts: list[int], shards: list[int], seed: int = 0) -> np.ndarray:
    """How many rows each part sends to each shard; both sizes are met exactly."""
    rng = np.random.default_rng(seed)
    matrix, room = np.zeros((len(parts), len(shards)), np.int64), np.array(shards, np.int64)
    for part, rows in enumerate(parts):
        rest = rows
        for shard in range(len(shards)):
            matrix[part, shard] = _drawn(rng, int(room[shard]), int(room[shard + 1:].sum()), rest)
            rest -= matrix[part, shard]
        room -= matrix[part]
    return matrix


def shuffled(rows: DataFrame, shards: int = SHARDS, seed: int = 0, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot`` in it, gapless from 0.

    Columns of these names are replaced. Every column must be of a type that Spark can
    hash, which leaves out maps.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    table = kept(rows.select(columns), "rows")
    draws = [F.xxhash64(F.lit(f"{seed} {use}"), *[F.col(f"`{c}`") for c in columns]) for use in ("part", "send", "place", "tie")]
    total = table.count()
    parts = 1 + total // rows_per_part
    dealt = table.select("*", F.pmod(draws[0], F.lit(parts)).alias("__part"))

    sizes = {r["__part"]: r["count"] for r in dealt.groupBy("__part").count().collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    ends = spark.createDataFrame([(p, row) for p, row in enumerate(matrix.cumsum(axis=1).tolist())], "__part long, __ends array<long>")
    number = F.row_number().over(Window.partitionBy("__part").orderBy(draws[1], draws[3]))
    sent = (dealt.withColumn("__number", number).join(ends, "__part")
            .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__number")))))

    # A shard grows with the table, so its permutation is cut into ranges of the random order.
    ranged = sent.select(*columns, "shard", F.pmod(F.shiftrightunsigned(draws[2], 20), F.lit(parts)).alias("__range"))
    before = Window.partitionBy("shard").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("shard", "__range").agg(F.count("*").alias("n"))
               .select("shard", "__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__offset")))
    place = F.row_number().over(Window.partitionBy("shard", "__range").orderBy(draws[2], draws[3]))
    return (ranged.withColumn("__place", place).join(offsets, ["shard", "__range"])
            .select(*columns, "shard", (F.col("__offset") + F.col("__place") - 1).alias("slot")))


def write_shards(rows: DataFrame, path: str, **options) -> None:
    """Write ``rows`` under ``path``, one ``shard=N`` folder each, ordered by slot within and across its files."""
    (shuffled(rows, **options).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and CRC-32 of its text."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = (spark.read.parquet(f"{sf_dir}/documents.parquet")
                 .select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32")))
    return shuffled(documents).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
