"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keep = Callable[[DataFrame, str], DataFrame]


def components(links: DataFrame, keep: Keep) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with over any number of steps.

    ``links`` has two node columns ``a`` and ``b``. Each round gives a node the smallest
    component among its neighbours, then that component's own: chains halve, so the
    rounds grow with the logarithm of their length. ``keep`` writes a table and reads
    it back, which cuts the lineage between rounds.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                  .select("node", F.least("node", "least").alias("component")), "round=0")
    turn, changed = 0, True
    while changed:
        turn += 1
        seen = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        low = labels.join(seen, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        jump = labels.select(F.col("node").alias("now"), F.col("component").alias("next"))
        after = keep(low.join(jump, "now").select("node", "was", F.least("now", "next").alias("component")), f"round={turn}")
        changed = not after.where("component != was").isEmpty()
        labels = after.select("node", "component")
    return labels
