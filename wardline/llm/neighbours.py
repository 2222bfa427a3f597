"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest vectors with the same label: all that reach the
threshold, so a list grows as long as it is saturated with links, and a few more to
travel by. The first lists come from random hyperplane buckets. Then each round compares
the neighbours of every vector with one another, since a neighbour's neighbour is likely
a neighbour. An audit searches all rows for the links of a fixed number of vectors; until
enough of these links are known, another round with new buckets follows. Links are
checked in double precision at the end.

Lists of a large family would hold the square of its size. Vectors in crowded buckets
therefore meet all others of their label, block by block: their links are counted, and
only as many are stored as connect them. All vectors do so if the rounds end too early.

Equal vectors with equal labels are one node from the start. Vectors that are null,
empty, zero, or hold null or non-finite components, and vectors without a label, link
with nothing. Rows that repeat an id are nodes of their own that share the id.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.scratch import kept

COSINE = 0.93
TRAVEL = 6
TABLES = 10
BUCKET = 128
MOST_IN_BLOCK = 1024
COUNTED_IN_BLOCK = 4096
AUDITED = 200
RECALL = 0.97
ROUNDS = 8


def _nodes(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    def parse(batches):
        for batch in batches:
            digests, units = [], []
            for v, name in zip(batch.column(1), batch.column(2).to_pylist()):
                x = np.array(v.as_py() or [], dtype=np.float64) if v.is_valid else np.zeros(0)
                most = np.abs(x).max(initial=0)
                # A power of two is exact, and keeps the squares of huge and tiny components in range.
                scaled = np.ldexp(x, -np.frexp(most)[1]) if np.isfinite(most) else x
                norm = np.sqrt((scaled * scaled).sum())
                if name is None or not np.isfinite(norm) or norm == 0:
                    digests.append(None)
                    units.append(None)
                else:
                    digests.append(hashlib.blake2b((x + 0.0).tobytes() + name.encode(), digest_size=16).digest())
                    units.append((scaled / norm).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(digests, pa.binary()),
                                              pa.array(units, pa.binary())], ["id", "label", "digest", "unit"])

    return vectors.select(F.col(key).cast("long"), vector, F.col(label).cast("string")).mapInArrow(
        parse, "id long, label string, digest binary, unit binary")


def _close(ids: np.ndarray, unit: list[bytes]) -> tuple[list, list, list]:
    """Per vector of a block: every other one near the threshold, and the next best ones."""
    x = np.stack([np.frombuffer(u, np.float64) for u in unit])
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    best = np.zeros(cosine.shape, bool)
    k = min(TRAVEL, len(ids) - 1)
    np.put_along_axis(best, np.argpartition(-cosine, k - 1, axis=1)[:, :k], True, axis=1)
    a, b = np.nonzero((best | (cosine >= COSINE - 1e-9)) & (ids[:, None] != ids[None]))
    return ids[a], ids[b], cosine[a, b]


def _compare(table: pa.Table) -> pa.Table:
    """Neighbours within one group of vectors that have equal lengths."""
    out: tuple = ([], [], [])
    sizes = np.array([len(u) for u in table.column("unit").to_pylist()])
    for size in np.unique(sizes):
        part = table.filter(pa.array(sizes == size))
        if part.num_rows > 1:
            for kept_, new in zip(out, _close(part.column("id").to_numpy(), part.column("unit").to_pylist())):
                kept_.append(new)
    a, b, cosine = (np.concatenate(x) if x else np.zeros(0) for x in out)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def _listed(edges: DataFrame) -> DataFrame:
    """The lists: all links, and the best of the rest."""
    rest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    edges = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    near = F.col("cosine") >= COSINE - 1e-9
    return edges.where(near).union(edges.where(~near).withColumn("r", F.row_number().over(rest))
                                   .where(F.col("r") <= TRAVEL).drop("r"))


def _buckets(nodes: DataFrame, bits: int, seed: int) -> DataFrame:
    """Each node once per table, under the signs of its products with random directions."""
    def hashed(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for unit in batch.column(2).to_pylist():
                x = np.frombuffer(unit, np.float64)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((TABLES * bits, len(x)))
                signs = (planes[len(x)] @ x > 0).reshape(TABLES, bits)
                codes.append((signs @ (1 << np.arange(bits)) * TABLES + np.arange(TABLES)).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))],
                                             ["id", "label", "unit", "codes"])

    codes = nodes.select("id", "label", "unit").mapInArrow(hashed, "id long, label string, unit binary, codes array<long>")
    return codes.select("id", "label", "unit", F.explode("codes").alias("code"))


def _blocks(rows: DataFrame, *keys: str, seed: int) -> DataFrame:
    """Compare the rows of each key with one another; crowded keys in blocks dealt anew each round."""
    crowd = rows.groupBy(*keys).agg((1 + F.floor(F.count("*") / MOST_IN_BLOCK)).alias("blocks"))
    dealt = rows.join(crowd, list(keys)).withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), "blocks"))
    return dealt.groupBy(*keys, "block").applyInArrow(_compare, "a long, b long, cosine double")


def _audit(nodes: DataFrame, edges: DataFrame) -> float:
    """Share of the true links of a fixed number of nodes that the lists hold."""
    asked = nodes.orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "label", "unit").collect()
    shared = nodes.sparkSession.sparkContext.broadcast([(r.id, r.label, bytes(r.unit)) for r in asked])

    def search(batches):
        for batch in batches:
            ids, labels, units = (batch.column(i).to_pylist() for i in range(3))
            a, b = [], []
            for own, label, unit in shared.value:
                same = [i for i, (x, u) in enumerate(zip(labels, units)) if x == label and len(u) == len(unit) and ids[i] != own]
                if same:
                    x = np.stack([np.frombuffer(units[i], np.float64) for i in same])
                    hits = np.flatnonzero(x @ np.frombuffer(unit, np.float64) >= COSINE)
                    a += [own] * len(hits)
                    b += [ids[same[i]] for i in hits]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    true = nodes.select("id", "label", "unit").mapInArrow(search, "a long, b long")
    known = edges.select("a", "b", F.lit(1).alias("known"))
    row = true.join(known, ["a", "b"], "left").agg(F.count("*").alias("n"), F.count("known").alias("known")).first()
    return row.known / row.n if row.n else 1.0


def _crowded(nodes: DataFrame, bits: int) -> DataFrame:
    """The ids of nodes in buckets too full to compare at once."""
    codes = _buckets(nodes, bits, 0).select("id", "label", "code")
    full = codes.groupBy("label", "code").count().where(F.col("count") > MOST_IN_BLOCK).select("label", "code")
    return codes.join(full, ["label", "code"]).select("id").distinct()


def _families(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and per column of a link matrix the first row of its component, or -1 without links."""
    rows, columns = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        if rows[i] < 0:
            rows[i] = i
            new = near[i] & (columns < 0)
            while new.any():
                columns[new] = i
                reached = near[:, new].any(axis=1) & (rows < 0)
                rows[reached] = i
                new = near[reached].any(axis=0) & (columns < 0)
    return rows, columns


def _counted(nodes: DataFrame, crowd: DataFrame) -> DataFrame:
    """All links of the nodes in ``crowd``: rows (a, b, more) that connect what is linked and add up to the linked rows of ``a``."""
    keys = ["label", "size", "crowded"]
    nodes = nodes.join(crowd.withColumn("crowded", F.lit(True)), "id", "left").select(
        "id", "label", "copies", "unit", F.length("unit").alias("size"), F.coalesce("crowded", F.lit(False)).alias("crowded"))
    asked = nodes.where("crowded").select("label", "size").distinct()
    nodes = nodes.join(asked, ["label", "size"], "left_semi")
    blocks = nodes.groupBy(*keys).agg((1 + F.floor(F.count("*") / COUNTED_IN_BLOCK)).alias("blocks"))

    def pack(table: pa.Table) -> pa.Table:
        ids, copies = (table.column(c).to_numpy().tobytes() for c in ("id", "copies"))
        return table.select(keys).slice(0, 1).append_column("ids", pa.array([ids])).append_column(
            "copies", pa.array([copies])).append_column("units", pa.array([b"".join(table.column("unit").to_pylist())]))

    packed = kept(nodes.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).groupBy(*keys, "block").applyInArrow(
        pack, "label string, size int, crowded boolean, ids binary, copies binary, units binary")
        .withColumn("name", F.monotonically_increasing_id()), "vector-blocks")
    names = packed.select("label", "size", "crowded", "name")
    pairs = kept(names.where("crowded").select("label", "size", F.col("name").alias("a")).join(
        names.withColumnRenamed("name", "b"), ["label", "size"]).where("NOT crowded OR a <= b").select("a", "b"), "vector-block-pairs")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, copies, x), (others, weights, y) = (
            (np.frombuffer(t.column("ids")[0].as_py(), np.int64), np.frombuffer(t.column("copies")[0].as_py(), np.int64),
             np.frombuffer(t.column("units")[0].as_py(), np.float64).reshape(-1, t.column("size")[0].as_py() // 8)) for t in (left, right))
        a, b = left.column("a")[0].as_py(), left.column("b")[0].as_py()
        near = np.empty((len(ids), len(others)), bool)
        more, back = np.zeros(len(ids)), np.zeros(len(others))
        for at in range(0, len(ids), 512):
            part = near[at:at + 512]
            part[:] = x[at:at + 512] @ y.T >= COSINE
            if a == b:
                part[np.arange(len(part)), at + np.arange(len(part))] = False
            linked = part.astype(np.float64)
            more[at:at + 512] = linked @ weights
            back += copies[at:at + 512] @ linked
        rows, columns = _families(near)
        family, first = np.unique(columns, return_index=True)
        family, first = family[family >= 0], first[family >= 0]
        # Each side is tied to a member of its own block, and these members to one another.
        root = np.arange(len(others))
        root[columns >= 0] = first[np.searchsorted(family, columns[columns >= 0])]
        out = [(a, ids, more, np.where(rows < 0, np.arange(len(ids)), rows), ids[family], others[first])]
        if a != b:
            out.append((b, others, back, root, ids[:0], ids[:0]))
        return pa.table({n: pa.array([v if n == "name" else v.astype(np.int64).tobytes() for v in c])
                         for n, c in zip(("name", "ids", "more", "root", "heads", "tails"), zip(*out))})

    def total(table: pa.Table) -> pa.Table:
        ids, more, roots, heads, tails = ([np.frombuffer(v, np.int64) for v in table.column(c).to_pylist()]
                                          for c in ("ids", "more", "root", "heads", "tails"))
        least, before = np.arange(len(ids[0])), None
        while before is None or (least != before).any():
            before = least
            for root in roots:
                lower = least.copy()
                np.minimum.at(lower, root, least)
                least = lower[root]
        heads, tails = np.concatenate(heads), np.concatenate(tails)
        return pa.table({"a": np.concatenate([ids[0], heads]), "b": np.concatenate([ids[0][least], tails]),
                         "more": np.concatenate([np.sum(more, axis=0), np.zeros(len(heads), np.int64)])})

    columns = ("a", "b", "size", "ids", "copies", "units")
    left, right = (packed.join(pairs.withColumn("name", F.col(side)), "name").select(*columns).toDF(*columns) for side in "ab")
    return kept(left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        meet, "name long, ids binary, more binary, root binary, heads binary, tails binary")
        .groupBy("name").applyInArrow(total, "a long, b long, more long"), "counted-links")


def link(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
         label: str = "label") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(every row with its node, links between nodes in both directions, counted links of crowded nodes)."""
    rows = kept(_nodes(vectors, key, vector, label), "vectors")
    nodes = kept(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("unit").alias("unit")).withColumn("id", F.monotonically_increasing_id()), "vector-nodes")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = max(1, (largest // BUCKET).bit_length())
    crowd = kept(_crowded(nodes, bits), "crowded-vectors")
    others = kept(nodes.join(crowd, "id", "left_anti"), "other-vectors")
    edges = None
    for turn in range(ROUNDS):
        fresh = _blocks(_buckets(others, bits, turn), "label", "code", seed=turn)
        edges = kept(_listed(fresh if edges is None else fresh.union(edges)), "neighbours")
        # A few entries of each list, others in each round, are enough to travel by: a large
        # family of copies is found through its members' lists without all of them meeting anew.
        some = Window.partitionBy("a").orderBy(F.xxhash64("b", F.lit(turn)), "b")
        ways = edges.withColumn("r", F.row_number().over(some)).where(F.col("r") <= 2 * TRAVEL)
        meet = ways.select(F.col("a").alias("via"), F.col("b").alias("id")).union(ways.select("b", "a")).distinct()
        around = meet.join(others.select("id", "unit"), "id")
        edges = kept(_listed(_blocks(around, "via", seed=turn).union(edges)), "neighbours")
        if _audit(others, edges) >= RECALL:
            break
    else:
        crowd, edges = nodes.select("id"), edges.limit(0)
    return rows.join(nodes.select("digest", "copies", "first", F.col("id").alias("node")), "digest", "left"), \
        edges.where(F.col("cosine") >= COSINE).select("a", "b"), _counted(nodes, crowd)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector."""
    rows, links, counted = link(vectors)
    rows = kept(rows.select("id", "node", "copies", "first"), "vector-rows")
    nodes = rows.where("node IS NOT NULL").select("node", "copies", "first").distinct()
    listed = links.join(nodes.select(F.col("node").alias("b"), "copies"), "b").select("a", "copies")
    counts = listed.union(counted.select("a", "more")).groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("more"))
    named = links.union(counted.where("a != b").select("a", "b")).join(
        nodes.select(F.col("node").alias("b"), F.col("first").alias("other")), "b")
    named = named.join(nodes.select(F.col("node").alias("a"), "first"), "a")
    label = components(named.select(F.col("first").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "first")
    component = F.coalesce("component_id", "first", "id")
    return (rows.join(counts, "node", "left").join(label, "first", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce(F.col("copies") - 1 + F.coalesce("more", F.lit(0)), F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
