"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt to shards by hash. Each shard becomes a KD-tree with median splits
and tight bounding boxes. A query visits a tree's nodes best first, by the highest
score that any point of the box could have, and stops where that falls below its k-th
score so far. The k-th score carries over from shard to shard within a task.

Components are scaled and floored to integers, so scores are exact. Vectors that are
null, empty, or hold null or non-finite components take no part, neither as queries
nor as candidates. Rows that repeat an id count as rows of their own: each asks for its own
best rows, and only leaves out itself. Vectors of different lengths have no product, so
a query only meets vectors as long as itself.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 64
QUERIES_PER_BLOCK = 256


class Tree:
    """A KD-tree: rows in leaf order, and per node its box, its rows and its children.

    ``ids`` has two columns: the id, and a number that tells rows with the same id apart.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order, nodes = np.arange(len(ids)), []

        def grow(a: int, b: int) -> int:
            own = points[order[a:b]]
            low, high = own.min(axis=0), own.max(axis=0)
            node = len(nodes)
            nodes.append([a, b, -1, -1, low, high])
            wide = int((high - low).argmax())
            if b - a > LEAF_ROWS and high[wide] > low[wide]:
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(own[:, wide], middle)]
                nodes[node][2:4] = grow(a, a + middle), grow(a + middle, b)
            return node

        grow(0, len(ids))
        self.ids, self.points = ids[order], points[order]
        self.rows = [tuple(n[:4]) for n in nodes]
        self.low, self.high = np.array([n[4] for n in nodes]), np.array([n[5] for n in nodes])

    @classmethod
    def read(cls, content: bytes) -> Tree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(content))
        return tree

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(query, its copy, id, score) of up to k best rows per query that reach its ``least``, which rises."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for i, (own, query, bound) in enumerate(zip(ids.tolist(), queries, bounds)):
            best: list[tuple[int, int, int]] = []  # (score, -id, -copy): the worst of the best k comes first
            kth, open_nodes = least[i], [(-bound[0], 0)]
            while open_nodes and -open_nodes[0][0] >= kth:
                a, b, left, right = self.rows[heapq.heappop(open_nodes)[1]]
                if left >= 0:
                    for child in (left, right):
                        if bound[child] >= kth:
                            heapq.heappush(open_nodes, (-bound[child], child))
                    continue
                scores = self.points[a:b] @ query
                for at in np.flatnonzero(scores >= kth):
                    other, copy = self.ids[a + at].tolist()
                    item = (int(scores[at]), -other, -copy)
                    if [other, copy] == own:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, item)
                    elif item > best[0]:
                        heapq.heapreplace(best, item)
                if len(best) == k:
                    kth = max(kth, best[0][0])
            least[i] = kth
            found += [(*own, -other, score) for score, other, _ in best]
        return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.stack([np.asarray(r.values) for r in rows]).astype(np.float64)


def search(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds: its k rows of highest score among all other rows."""
    whole = F.col("v").isNotNull() & (F.size("v") > 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & whole)
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v"), "asks")
            .withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("v", "asks")).cast("long"))
            .withColumn("length", F.size("v")))
    shards = 1 + rows.count() // SHARD_ROWS

    def plant(table: pa.Table) -> pa.Table:
        ids = np.stack([table.column("id").to_numpy(), table.column("copy").to_numpy()], axis=1)
        tree = pickle.dumps(vars(Tree(ids, _matrix(table.column("v")))))
        return pa.table({"length": table.column("length")[:1], "shard": table.column("shard")[:1].cast(pa.int64()),
                         "tree": pa.array([tree], pa.binary())})

    trees = (rows.select("id", "copy", "v", "length", F.pmod(F.xxhash64("id", "copy"), F.lit(shards)).alias("shard"))
             .groupBy("length", "shard").applyInArrow(plant, "length int, shard long, tree binary"))
    asked = rows.where("asks")
    blocks = (asked.withColumn("block", F.pmod(F.xxhash64("copy", "id"), F.lit(1 + asked.count() // QUERIES_PER_BLOCK)))
              .groupBy("length", "block").agg(F.flatten(F.collect_list(F.array("id", "copy"))).alias("ids"), F.flatten(F.collect_list("v")).alias("queries"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def visit(batches):
        least: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, block, ids, queries, tree in zip(*(batch.column(c) for c in ("length", "block", "ids", "queries", "tree"))):
                ids = ids.values.to_numpy().reshape(-1, 2)
                queries = queries.values.to_numpy().reshape(len(ids), -1)
                bound = least.setdefault((length.as_py(), block.as_py()), np.full(len(ids), -np.inf))
                found = Tree.read(tree.as_py()).search(ids, queries, k, bound)
                columns = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "copy", "id", "score"])

    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "id")
    # Every block is repeated for every shard, which Spark's size estimate leaves out: never broadcast it.
    return (blocks.join(trees.hint("merge"), ["length", "shard"]).mapInArrow(visit, "query_id long, copy long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
