"""Toxicity scores from a linear model over character n-grams.

Every feature says whether an n-gram (three to five bytes, A-Z folded to lower
case) occurs in a text. It is scaled by its naive Bayes log-count ratio between
toxic and clean texts, and a logistic regression is fitted on the scaled features.

Null and empty texts have no features, so they get the model's base rate. Labels
that are null are not learnt from; without labels of both kinds every text gets
the share of toxic labels (0 without any). Extra columns pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import utf8
from wardline.llm.columns import with_batches
from wardline.llm.scratch import passing

LENGTHS = (3, 4, 5)
BITS = 20
LABELLED_ROWS = 6000
CUTOFF = 0.3


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    base: float


def _grams(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each byte, and whether it lies within one text."""
    value = utf8.BYTE_VALUE[data].astype(np.uint32)
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    h = np.zeros(n, np.uint32)
    for i in range(length):
        h = h * np.uint32(0x9E3779B1) + value[i:n + i]
    whole = np.ones(len(data) + 1, bool)
    for i in range(1, length):
        cut = offsets[1:] - i
        whole[cut[cut >= 0]] = False
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (h + np.uint32(length)) >> np.uint32(32 - BITS), whole[:n]


def _present(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs among the wanted buckets, by text."""
    found = []
    for length in LENGTHS:
        bucket, whole = _grams(data, offsets, length)
        at = np.flatnonzero(wanted[bucket] & whole)
        text = np.searchsorted(offsets, at, "right") - 1
        found.append((text.astype(np.uint64) << np.uint64(BITS)) | bucket[at])
    pairs = np.unique(np.concatenate(found))
    return (pairs >> np.uint64(BITS)).astype(np.int64), (pairs & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _examples(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """Per labelled text its label and the buckets that it holds."""
    every = np.ones(1 << BITS, bool)

    def features(batches):
        for batch in batches:
            label_of = batch.column(1)
            for row, data, offsets in utf8.chunks(batch.column(0)):
                texts, buckets = _present(data, offsets, every)
                cuts = np.searchsorted(texts, np.arange(len(offsets)))
                held = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(buckets, pa.int32()))
                yield pa.RecordBatch.from_arrays([label_of.slice(row, len(held)), held], ["label", "held"])

    return labelled.select(text, F.col(label).cast("int")).mapInArrow(features, "label int, held array<int>")


def _telling(examples: DataFrame, texts: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Which buckets carry signal, and the log-count ratio of every bucket that does.

    Buckets that are as common in either class, or in fewer than three texts, carry none.
    """
    counts = examples.select("label", F.explode("held").alias("bucket")).groupBy("bucket").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    ratio = (F.log((F.col("toxic") + 1) / F.lit(toxic + 2.0))
             - F.log((F.col("texts") - F.col("toxic") + 1) / F.lit(texts - toxic + 2.0)))
    found = counts.where("texts >= 3").select("bucket", ratio.alias("ratio")).where("abs(ratio) > 1").toArrow()
    used, ratios = np.zeros(1 << BITS, bool), np.zeros(1 << BITS)
    used[found["bucket"].to_numpy()] = True
    ratios[found["bucket"].to_numpy()] = found["ratio"].to_numpy()
    return used, ratios


def _only(examples: DataFrame, used: np.ndarray) -> pa.Table:
    """The examples with no other buckets than the used ones."""
    shared = examples.sparkSession.sparkContext.broadcast(used)

    def narrow(batches):
        for batch in batches:
            held = batch.column(1)
            buckets = held.flatten().to_numpy()
            keep = shared.value[buckets]
            ends = np.concatenate([[0], np.cumsum(keep)])
            cuts = ends[np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(buckets[keep], pa.int32()))],
                ["label", "held"])

    return examples.mapInArrow(narrow, examples.schema).toArrow()


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", rounds: int = 120,
        penalty: float = 1e-4) -> Model:
    """Fit on ``labelled``, whose size the caller bounds (see ``labelled_sample``).

    The buckets are counted and chosen on the cluster; only the chosen ones of each text
    reach the driver, where the regression runs.
    """
    with passing(labelled.sparkSession) as keep:
        examples = keep(_examples(labelled.where(F.col(label).isin(0, 1)), text, label), "toxicity-examples")
        total = examples.agg(F.count("*").alias("texts"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
        rate = total.toxic / total.texts if total.texts else 0.0
        if rate in (0.0, 1.0):
            return Model(np.zeros(1 << BITS, np.float32), 40.0 if rate else -40.0)
        used, ratio = _telling(examples, total.texts, total.toxic)
        chosen = _only(examples, used).combine_chunks()
    y = chosen["label"].to_numpy().astype(np.float64)
    lists = chosen["held"].combine_chunks()
    columns = lists.flatten().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy())
    unit = np.sqrt((ratio[columns] ** 2).sum() / len(y)) + 1e-9
    scale = ratio[columns] / unit
    w, b = np.zeros(1 << BITS), np.log(rate / (1 - rate))
    ahead, speed = w.copy(), 1.0
    for _ in range(rounds):
        margin = b + np.bincount(owner, scale * ahead[columns], len(y))
        error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - y
        step = ahead - 4.0 * (np.bincount(columns, scale * error[owner], 1 << BITS) / len(y) + penalty * ahead)
        b -= 4.0 * error.mean()
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, w, speed = step + (speed - 1) / faster * (step - w), step, faster
    return Model((w * ratio / unit).astype(np.float32), float(b))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out quarter, in hash order.

    The bound makes the label table small enough to send to every task, so the
    documents are read once and never shuffled.
    """
    name = F.col("doc_id").cast("string")
    chosen = (labels.where((F.crc32(name) % 4 != 2) & F.col("toxic").isin(0, 1))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score(documents: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``, the chance from 0 to 1 that the text is toxic, to every row."""
    # Plain values: workers could not unpack a class of this package without a copy of it.
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.base))

    def start():
        weights, base = shared.value
        used = weights != 0

        def compute(batch):
            margin = np.full(batch.num_rows, base)
            for row, data, offsets in utf8.chunks(batch.column(text)):
                texts, buckets = _present(data, offsets, used)
                margin[row:row + len(offsets) - 1] += np.bincount(texts, weights[buckets], len(offsets) - 1)
            return [pa.array(1 / (1 + np.exp(-np.clip(margin, -40, 40))))]

        return compute

    return with_batches(documents, {into: "double"}, start)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and mark those at or above the cutoff as toxic."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit(labelled_sample(documents, labels))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score(documents, model, into="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
