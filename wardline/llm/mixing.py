"""Mixing sources to target weights in blocks of equal length.

The words of each source form one stream, cut into blocks of a fixed number of words.
Every output shard draws how many blocks it takes from each source. The draws are
multinomial, given that all shards together take exactly each source's share. The
drawn slots go through a pseudorandom permutation of the source's block numbers, a
new one for each pass over the source, and meet the blocks by number.

A null source is a source of its own. Null and empty texts hold no words and are never
taken. The seed fixes every draw, so reruns give the same mixture. There is one row on
the driver per source, and one count per source and output shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm import utf8
from wardline.llm.columns import with_batches
from wardline.llm.scratch import kept

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARDS = 64
SLOTS_PER_PIECE = 1 << 16
DOCUMENTS_PER_CHUNK = 50_000


@dataclass(frozen=True)
class Source:
    name: str | None
    words: int
    target: float
    blocks: int
    slots: int


def targets(words: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> list[float]:
    """Share out all words by weight; what a source cannot take goes to the others by weight."""
    got = [0.0] * len(words)
    free, left = [i for i, n in enumerate(words) if n], float(sum(words))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * words[i]]
        for i in full or free:
            got[i] = float(most * words[i]) if full else unit * weights[i]
        left -= sum(got[i] for i in full)
        free = [i for i in free if i not in full] if full else []
    return got


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0..size-1 sends each index."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):  # values outside the range walk on along their cycle
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (utf8.mix(right + salt) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _sized(documents: DataFrame, *keys: str) -> DataFrame:
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return kept(documents.select(*keys, "source", words.alias("size")), "sizes")


def _plan(sized: DataFrame, weights: Sequence[float], block_words: int) -> tuple[list[Source], int]:
    rows = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    words = [r.words or 0 for r in rows]
    plan = []
    for row, n, target in zip(rows, words, targets(words, [weights[i % len(weights)] for i in range(len(rows))])):
        blocks = -(-n // block_words)
        plan.append(Source(row.source, n, target, blocks, round(target * blocks / n) if n else 0))
    return plan, sum(r.n for r in rows)


def _streams(sized: DataFrame, plan: list[Source], documents: int, keys: Sequence[str]) -> DataFrame:
    """Each document's first word number in its source's stream.

    Documents are dealt to chunks by hash, so no source is numbered in a single task.
    """
    spark = sized.sparkSession
    chunks = 1 + documents // DOCUMENTS_PER_CHUNK
    table = spark.createDataFrame([(i, s.name, s.words, s.target) for i, s in enumerate(plan)],
                                  "source_no int, name string, source_size long, target double")
    rows = (sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
            .withColumn("chunk", F.pmod(F.xxhash64(*keys), F.lit(chunks))))
    within = Window.partitionBy("source_no", "chunk").orderBy(*keys, "size").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
               .select("source_no", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    return (rows.withColumn("end", F.sum("size").over(within)).join(offsets, ["source_no", "chunk"])
            .withColumn("start", F.col("offset") + F.col("end") - F.col("size")).drop("chunk", "offset", "end"))


def draw(spark: SparkSession, plan: list[Source], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mixture: which block of which source fills each slot of each output shard."""
    rng = np.random.default_rng(seed)
    left = np.array([s.slots for s in plan], np.int64)
    pieces, done = [], np.zeros(len(plan), np.int64)
    for shard in range(shards if left.sum() else 0):
        size = int(left.sum()) // (shards - shard)
        # One count after the other: given the total, multinomial counts are hypergeometric.
        counts, rest = np.zeros(len(plan), np.int64), size
        for i, n in enumerate(left):
            others = int(left[i + 1:].sum())
            counts[i] = _hypergeometric(rng, int(n), others, rest)
            rest -= counts[i]
        for i, n in enumerate(counts):
            pieces += [(shard, i, int(done[i] + a), int(min(n - a, SLOTS_PER_PIECE)))
                       for a in range(0, int(n), SLOTS_PER_PIECE)]
        done, left = done + counts, left - counts
    sizes = [s.blocks for s in plan]

    def fill(batches):
        for batch in batches:
            for shard, source, first, n in zip(*(c.to_pylist() for c in batch.columns)):
                slots = np.arange(first, first + n)
                passes, index = slots // sizes[source], slots % sizes[source]
                block = np.concatenate([permuted(index[passes == p], sizes[source], (seed * 1_000_003 + source) * 64 + int(p))
                                        for p in np.unique(passes)])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, shard, np.int32)), pa.array(slots),
                                                  pa.array(np.full(n, source, np.int32)), pa.array(block)],
                                                 ["shard", "slot", "source_no", "block"])

    drawn = spark.createDataFrame(pieces, "shard int, source_no int, first long, n long")
    return drawn.mapInArrow(fill, "shard int, slot long, source_no int, block long")


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, picks: int) -> int:
    if not picks or not good:
        return 0
    if not bad:
        return picks
    if good + bad < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, picks))
    share, total = good / (good + bad), good + bad  # at this size its normal limit is exact to a block
    spread = (picks * share * (1 - share) * (total - picks) / (total - 1)) ** 0.5
    return int(min(good, picks, max(0, picks - bad, round(rng.normal(picks * share, spread)))))


def mix(documents: DataFrame, keys: Sequence[str] = ("doc_id",), weights: Sequence[float] = WEIGHTS,
        block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``documents`` (``keys``, text, source): (documents by stream, their spans by block, mixture).

    Spans tell which words of which document lie in a block; the mixture tells which
    blocks each output shard takes, in order. Both have ``source_no`` and ``block``.
    """
    sized = _sized(documents, *keys)
    plan, n = _plan(sized, weights, block_words)
    streams = _streams(sized, plan, n, keys)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    spans = (streams.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
             .withColumn("from_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
             .withColumn("to_word", F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))))
    return streams, spans, draw(documents.sparkSession, plan, shards, seed)


def _taken(spans: DataFrame, mixture: DataFrame) -> DataFrame:
    return spans.join(mixture.groupBy("source_no", "block").agg(F.count("*").alias("times")), ["source_no", "block"])


def document_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeats counted."""
    streams, spans, mixture = mix(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
    taken = (_taken(spans, mixture).withColumn("words", (F.col("to_word") - F.col("from_word")) * F.col("times"))
             .select("doc_id", "size", "source_size", "target", "source_no", "start", "words"))
    none = streams.select("doc_id", "size", "source_size", "target", "source_no", "start", F.lit(0).cast("long").alias("words"))
    return (taken.unionByName(none).groupBy("doc_id", "size", "source_size", "target", "source_no", "start")
            .agg(F.sum("words").alias("taken"), F.count_if(F.col("size") == 0).alias("rows"))
            # Rows without words have no place of their own in the stream, so repeats meet here.
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("rows", F.lit(1)))))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents as the mixture takes them, in the columns of ``documents``.

    A text keeps the words of the blocks taken, and holds them as often as they are
    taken; documents of which nothing is taken go. ``n_chars`` follows the new text.
    """
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text", "source"))
    numbered = documents.withColumn("__copy", F.row_number().over(order))
    _, spans, mixture = mix(numbered, ("doc_id", "__copy"), **options)
    pieces = (_taken(spans, mixture).groupBy("doc_id", "__copy")
              .agg(F.array_sort(F.collect_list(F.struct("from_word", "to_word", "times"))).alias("__pieces"))
              .withColumnsRenamed({"doc_id": "__id", "__copy": "__no"}))
    joined = numbered.join(pieces, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__copy") == F.col("__no")))

    def start():
        return lambda batch: [pa.array([_cut(t, p) for t, p in zip(batch.column("text").to_pylist(),
                                                                    batch.column("__pieces").to_pylist())], pa.string())]

    cut = with_batches(joined, {"__text": "string"}, start)
    new = {"text": F.col("__text"), "n_chars": F.length("__text").cast("long")}
    return cut.select([new[c].cast(documents.schema[c].dataType).alias(c) if c in new else F.col(c)
                       for c in documents.columns])


def _cut(text: str, pieces: list[dict]) -> str:
    """The given word ranges of a text, pass after pass; neighbouring ranges stay joined."""
    data = text.encode()
    starts, ends = utf8.words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    passes = []
    for turn in range(max(p["times"] for p in pieces)):
        runs: list[list[int]] = []
        for p in (p for p in pieces if p["times"] > turn):
            if runs and runs[-1][1] == p["from_word"]:
                runs[-1][1] = p["to_word"]
            else:
                runs.append([p["from_word"], p["to_word"]])
        passes += [data[starts[a]:ends[b - 1]].decode() for a, b in runs]
    return "\n".join(passes)
