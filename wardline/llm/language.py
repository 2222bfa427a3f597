"""Language identification by prediction by partial matching.

One byte context tree per language, up to three bytes deep, is counted once and then
frozen. A byte costs -log2 of its share in the longest known context; a byte that the
context has not seen costs the escape from it plus its price in the next shorter
context, down to 8 bits in the empty one (escape method C, without exclusions). The
language whose tree codes the whole text in the fewest bits wins.

A text that is null or holds no letter gets ``und`` with score 0; so does every text
when nothing could be learnt. Equal code lengths go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import utf8
from wardline.llm.columns import with_batches

DEPTH = 3
DOCUMENTS_PER_LANGUAGE = 400
# Every text is read as if spaces preceded it, so its first bytes have full contexts.
LEAD = b" " * DEPTH


@dataclass(frozen=True)
class Trees:
    """Per order: the known grams, their code lengths and their escape costs, by language."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[tuple[np.ndarray, np.ndarray]]


def _grams(column: pa.Array):
    """(first row, rows, gram that ends at each byte, start of each text) by chunk."""
    led = pc.binary_join_element_wise(pa.scalar(LEAD), pc.fill_null(column, "").cast(pa.binary()), pa.scalar(b""))
    for row, data, offsets in utf8.chunks(led.cast(pa.string())):
        x = data.astype(np.uint32)
        gram = x.copy()
        for back in range(1, DEPTH + 1):
            gram[back:] |= x[:-back] << np.uint32(8 * back)
        inside = np.ones(len(x), bool)
        for i in range(DEPTH):
            inside[offsets[:-1] + i] = False
        counts = np.diff(offsets) - DEPTH
        yield row, counts, gram[inside], np.concatenate([[0], np.cumsum(counts)])


def _counts(learn: DataFrame, text: str, language: str) -> DataFrame:
    def count(batches):
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for row, sizes, grams, _ in _grams(batch.column(0)):
                owner = np.repeat(names[row:row + len(sizes)], sizes)
                for name in set(names[row:row + len(sizes)]):
                    found, n = np.unique(grams[owner == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        ["language", "gram", "n"])

    return (learn.select(text, language).mapInArrow(count, "language string, gram long, n long")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


def fit(learn: DataFrame, text: str = "text", language: str = "lang") -> Trees:
    """Count the context trees of ``learn``, whose size the caller bounds (see ``sample``)."""
    rows = _counts(learn.where(F.col(language).isNotNull()), text, language).toPandas()
    languages = sorted(set(rows.language))
    which = rows.language.map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    full, n = rows.gram.to_numpy(np.uint32), rows.n.to_numpy(np.float64)
    grams, bits, escape = [], [], []
    for order in range(DEPTH + 1):
        known, at = np.unique(full & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        count = np.zeros((len(known), len(languages)))
        np.add.at(count, (at, which), n)
        contexts, context = np.unique(known & np.uint32(0xFFFFFF00), return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, context, count)
        np.add.at(kinds, context, (count > 0).astype(float))
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            own = -np.log2(count / (total + kinds)[context])
        shorter = _price(known & np.uint32((1 << 8 * order) - 1), order - 1, grams, bits, escape, len(languages))
        grams.append(known)
        bits.append(np.where(count > 0, own, leave[context] + shorter))
        escape.append((contexts, leave))
    return Trees(languages, grams, [b.astype(np.float32) for b in bits], escape)


def _price(gram, order, grams, bits, escape, languages) -> np.ndarray:
    """Code length of the last byte of each gram, by language, from contexts of ``order`` bytes down."""
    if order < 0:
        return np.full((len(gram), languages), 8.0)
    if not len(grams[order]):
        return _price(gram, order - 1, grams, bits, escape, languages)
    gram = gram & np.uint32((1 << 8 * (order + 1)) - 1)
    at = np.minimum(np.searchsorted(grams[order], gram), len(grams[order]) - 1)
    out = bits[order][at]
    new = np.flatnonzero(grams[order][at] != gram)
    if len(new):
        contexts, leave = escape[order]
        context = gram[new] & np.uint32(0xFFFFFF00)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        left = np.where((contexts[at] == context)[:, None], leave[at], 0)
        out[new] = left + _price(gram[new], order - 1, grams, bits, escape, languages)
    return out


def sample(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` documents of each language outside the held-out quarter, chosen by hash."""
    known = documents.where(F.col("lang").isNotNull() & (F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    spread = 1 << 30
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for name, size in sizes.items():
        chosen = chosen | ((F.col("lang") == name) & (F.pmod(F.xxhash64("doc_id"), F.lit(spread))
                                                      < spread * min(1.0, per_language / size)))
    return known.where(chosen).select("text", "lang")


def identify(documents: DataFrame, trees: Trees, text: str = "text", into: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the language of each text and its share of belief among the learnt languages."""
    # Plain arrays: workers could not unpack a class of this package without a copy of it.
    shared = documents.sparkSession.sparkContext.broadcast((trees.languages, trees.grams, trees.bits, trees.escape))

    def start():
        languages, known, bits, escape = shared.value
        n = len(languages)
        names = np.array([*languages, "und"], object)

        def compute(batch):
            best, share = np.full(batch.num_rows, n), np.zeros(batch.num_rows)
            column = batch.column(text)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
            for row, sizes, grams, starts in _grams(column) if n else ():
                price = _price(grams, DEPTH, known, bits, escape, n)
                total = np.zeros((len(sizes), n))
                held = np.flatnonzero(sizes)
                if len(held):
                    total[held] = np.add.reduceat(price, starts[:-1][held], axis=0, dtype=np.float64)
                now = slice(row, row + len(sizes))
                best[now] = np.where(letters[now], total.argmin(axis=1), n)
                behind = np.minimum(total - total.min(axis=1, keepdims=True), 1000)
                share[now] = np.where(letters[now], 1 / np.exp2(-behind).sum(axis=1), 0)
            return [pa.array(names[best], pa.string()), pa.array(share)]

        return compute

    return with_batches(documents, {into: "string", score: "double"}, start)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from trees learnt outside the held-out quarter."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(documents.select("doc_id", "text"), fit(sample(documents))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
