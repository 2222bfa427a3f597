"""Term features over token arrays: counts, top-k vocabularies, tf-idf and hashing."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16


def term_counts(docs: DataFrame, key: str, tokens: str, min_len: int = 2) -> DataFrame:
    """(key, term, n): how often each term of at least ``min_len`` characters occurs per document."""
    return (docs.select(key, F.explode(tokens).alias("term")).filter(F.length("term") >= min_len)
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("n")))


def top_terms(counts: DataFrame, k: int, weight: str = "n") -> DataFrame:
    """The k terms with the largest total ``weight``, ties alphabetical, with 0-based
    ``idx`` in alphabetical order. The result has at most k rows."""
    top = (counts.groupBy("term").agg(F.sum(weight).alias("_total"))
           .orderBy(F.col("_total").desc(), "term").limit(k))
    return top.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"))


def count_vectorize(docs: DataFrame, key: str, tokens: str, k: int = 100) -> DataFrame:
    """Per document, the counts of the corpus's k most frequent terms that occur in it."""
    counts = term_counts(docs, key, tokens)
    vocab = top_terms(counts, k)
    return counts.join(F.broadcast(vocab), "term").select(key, "term", "idx", "n")


def tfidf(docs: DataFrame, key: str, tokens: str, min_len: int = 2) -> DataFrame:
    """tf x (ln((1 + n) / (1 + df)) + 1), L2-normalised per document.

    Document frequencies are a grouped count joined back on the term. A common term
    occurs in most documents, so its rows are dealt to ``SALTS`` tasks, each of which
    gets its own copy of the frequencies. The norm is a window over one document's terms.
    """
    counts = term_counts(docs, key, tokens, min_len).withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALTS)))
    n_docs = docs.select(key).distinct().count()
    df = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
          .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    w = counts.join(df, ["term", "_salt"]).withColumn(
        "_w", F.col("n") * (F.log((1 + F.lit(float(n_docs))) / (1 + F.col("_df"))) + 1))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return w.select(key, "term", (F.col("_w") / norm).alias("weight"))


def hash_counts(docs: DataFrame, key: str, tokens: str, buckets: int = 1024) -> DataFrame:
    """(key, bucket, n): token counts hashed into ``buckets`` with 32-bit MurmurHash3
    (seed 42) of the UTF-8 bytes, taken as a non-negative remainder."""
    tf = HashingTF(inputCol=tokens, outputCol="_vec", numFeatures=buckets)
    # The vector's own fields list the buckets in use, so the others never become rows.
    v = tf.transform(docs.select(key, tokens)).select(key, F.unwrap_udt("_vec").alias("_v"))
    return (v.select(key, F.explode(F.arrays_zip(F.col("_v.indices").alias("bucket"), F.col("_v.values").alias("n"))).alias("_b"))
            .select(key, F.col("_b.bucket").cast("int").alias("bucket"), F.col("_b.n").cast("long").alias("n")))
