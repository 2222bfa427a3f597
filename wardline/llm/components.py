"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.scratch import kept


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id in ``links`` (a, b).

    Alternating star steps: each node hands its larger, then its smaller neighbours on to
    the smallest one it knows. No step gathers the neighbours of a node in one place, and
    the number of steps grows with the logarithm of the graph's width.
    """
    # A link that has two rows of the same id, or a missing one, connects nothing.
    edges = kept(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        large = large.distinct()
        nearest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(nearest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
                 .where("high != low").distinct())
        edges = kept(small, "links")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("h")).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return found.union(edges.select("low", "low")).distinct()
