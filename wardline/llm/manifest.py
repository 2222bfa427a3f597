"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are leaves of one tree per source, in key order; the trees' roots are the leaves
of a tree over all sources. Every ``FANOUT`` neighbouring nodes share a parent.

A tree is cut into aligned blocks of ``FANOUT ** HEIGHT`` leaves, each hashed in one
place. The blocks then run a butterfly exchange: in every round, the up to ``FANOUT``
blocks that hold sibling nodes swap them, and each hashes the common parent for itself.
After the last round every block holds its tree's root and all siblings on the way
there, so no second pass carries proofs down. A tree's last nodes cover fewer blocks;
there, each block answers for the missing ones too.

Only digests are shuffled, never field values. A null field has a digest of its own;
rows that repeat a key are leaves of their own, in the order of their digests. An empty
table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.scratch import kept

FANOUT = 16
HEIGHT = 3
DIGEST = 64  # hex digits of a digest

STEPS = "array<struct<at: int, run: string>>"  # a node's place among its siblings, and all their digests


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row's fields in order: each ``-`` if null, else its byte length, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(leaves: DataFrame, order: Sequence[str], block_leaves: int) -> tuple[DataFrame, int]:
    """Each leaf's place ``at`` in its tree along ``order``, its block and the tree's ``total``; also the largest total."""
    parts = kept(leaves.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (parts.groupBy("tree", "part").agg(F.count("*").alias("rows"))
             .select("tree", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
                     F.sum("rows").over(tree).alias("total")))
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    placed = parts.join(sizes, ["tree", "part"]).withColumn("at", F.col("offset") + number - 1).drop("part", "offset")
    most = parts.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    return placed.withColumn("block", F.floor(F.col("at") / block_leaves)), most


def _levels(leaves: list[str], total: int, fanout: int, height: int) -> list[list[str]]:
    """All nodes above the leaves of one block, level by level; the last level is a single node."""
    levels = [leaves]
    rises = total > fanout ** height
    while len(levels) <= height if rises else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def _blocks(placed: DataFrame, most: int, fanout: int, height: int) -> DataFrame:
    """Every block's way to its tree's root: (tree, block, node, steps), ``node`` being the root."""
    leaves_each = fanout ** height

    def top(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        total = leaves["total"][0].as_py()
        node = _levels(leaves["leaf"].to_pylist(), total, fanout, height)[-1][0]
        return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1], "blocks": [-(-total // leaves_each)], "node": [node]})

    state = (placed.select("tree", "block", "at", "total", "leaf").groupBy("tree", "block")
             .applyInArrow(top, "tree string, block long, blocks long, node string"))
    state, stride = state.withColumn("steps", F.array().cast(STEPS)), 1
    while stride * leaves_each < most:
        state, stride = _exchange(state, stride, fanout), stride * fanout
    return state


def _exchange(state: DataFrame, stride: int, fanout: int) -> DataFrame:
    """One butterfly round: blocks at the same place below sibling nodes swap these and hash the parent."""
    own = F.col("block") % stride
    node_no = F.floor(F.col("block") / stride)
    below = F.least(F.lit(stride), F.col("blocks") - node_no * stride)  # blocks under this node
    sent = (state.where(F.col("blocks") > stride)
            .select("*", node_no.alias("node_no"), F.explode(F.sequence(own, F.lit(stride - 1), below)).alias("slot"))
            .withColumn("parent", F.floor(F.col("node_no") / fanout)))
    members = F.array_sort(F.collect_list(F.struct("node_no", "node", "block", "blocks", "steps",
                                                   (F.col("slot") == own).alias("own"))))
    met = (sent.groupBy("tree", "parent", "slot").agg(members.alias("members"))
           .withColumn("run", F.array_join(F.col("members.node"), "")))
    risen = (met.select("tree", "run", "parent", F.explode(F.filter("members", lambda m: m["own"])).alias("m"))
             .select("tree", "m.block", "m.blocks", F.sha2("run", 256).alias("node"),
                     F.concat("m.steps", F.array(F.struct((F.col("m.node_no") - F.col("parent") * fanout).cast("int").alias("at"),
                                                          F.col("run")))).alias("steps")))
    return risen.unionByName(state.where(F.col("blocks") <= stride))


def _others(at: int, run: str) -> str:
    return run[:at * DIGEST] + run[(at + 1) * DIGEST:]


def _folded(node: str, steps: list[tuple[int, str]]) -> str:
    """The root that ``node`` leads to when it takes its place among the given siblings."""
    for at, run in steps:
        node = sha256((run[:at * DIGEST] + node + run[(at + 1) * DIGEST:]).encode()).hexdigest()
    return node


def _proved(placed: DataFrame, ways: DataFrame, fanout: int, height: int, siblings: bool) -> DataFrame:
    """Each leaf's root, the digest of its siblings, and the root that its ``claim`` leads to."""
    names = [f.name for f in placed.schema.fields if f.name not in ("tree", "block", "at", "total")]
    new = {"subroot": "string", "root": "string", "proof_sha256": "string", "folded_root": "string"}
    new |= {"siblings": "string"} if siblings else {}
    schema = ", ".join([f"`{n}` {placed.schema[n].dataType.simpleString()}" for n in names] + [f"{n} {t}" for n, t in new.items()])

    def prove(leaves: pa.Table, way: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        levels = _levels(leaves["leaf"].to_pylist(), leaves["total"][0].as_py(), fanout, height)
        runs = [["".join(level[i:i + fanout]) for i in range(0, len(level), fanout)] for level in levels[:-1]]
        upper = [(s["at"], s["run"]) for s in way["steps"][0].as_py()]
        tail = "".join(_others(at, run) for at, run in upper)
        columns: dict[str, list] = {name: [] for name in new if name not in ("subroot", "root")}
        for i, claim in enumerate(leaves["claim"].to_pylist()):
            steps = [(i // fanout ** k % fanout, level[i // fanout ** (k + 1)]) for k, level in enumerate(runs)]
            proof = "".join(_others(at, run) for at, run in steps) + tail
            columns["proof_sha256"].append(sha256(proof.encode()).hexdigest())
            columns["folded_root"].append(_folded(claim, steps + upper))
            if siblings:
                columns["siblings"].append(proof)
        columns |= {name: [way[name][0].as_py()] * len(leaves) for name in ("subroot", "root")}
        return pa.table([*(leaves[n] for n in names), *(pa.array(columns[n], pa.string()) for n in new)], names=[*names, *new])

    return placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(prove, schema)


def manifest(rows: DataFrame, fields: Sequence[str], key: str = "doc_id", source: str = "source",
             received: Mapping[str, str] | None = None, fanout: int = FANOUT, height: int = HEIGHT,
             siblings: bool = False) -> DataFrame:
    """One row per row of ``rows``: ``key``, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``fields`` enter the leaf in the given order. ``received`` names, for fields that were
    copied or sent elsewhere, the columns that hold them as they arrived: ``folded_root``
    is the root that the arrived row leads to, and ``verified`` tells whether it is the
    manifest's. With ``siblings``, the proof itself is returned: the digests of all
    siblings on the way to the root, one after the other.
    """
    arrived = {**{f: f for f in fields}, **(received or {})}
    # The prefix keeps a null source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit(""))
    leaves = rows.select(F.col(key).alias("key"), tree.alias("tree"), row_digest([F.col(f) for f in fields]).alias("leaf"),
                         row_digest([F.col(arrived[f]) for f in fields]).alias("claim"))
    # Written before it is sorted: finding the ranges would otherwise read and hash all rows once more.
    placed, most = _placed(kept(leaves, "digests"), ["key", "leaf", "claim"], fanout ** height)
    ways = kept(_blocks(placed, most, fanout, height), "ways")

    # The same exchange over the trees' roots gives each of them its way to the top.
    roots = ways.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    roots, most = _placed(roots, ["name"], fanout ** height)
    tops = _tops(roots, _blocks(roots, most, fanout, height), fanout, height)
    ways = (ways.withColumnRenamed("node", "subroot").join(tops, "tree")
            .select("tree", "block", "subroot", "root", F.concat("steps", "above").alias("steps")))
    return (_proved(placed, ways, fanout, height, siblings).withColumnRenamed("key", key)
            .withColumn("verified", F.col("folded_root") == F.col("root")).drop("claim"))


def _tops(roots: DataFrame, ways: DataFrame, fanout: int, height: int) -> DataFrame:
    """Each tree's way from its root to the manifest's: (tree, root, above)."""

    def climb(leaves: pa.Table, way: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        levels = _levels(leaves["leaf"].to_pylist(), leaves["total"][0].as_py(), fanout, height)
        upper = way["steps"][0].as_py()
        above = [[{"at": i // fanout ** k % fanout,
                   "run": "".join(level[i // fanout ** (k + 1) * fanout:][:fanout])} for k, level in enumerate(levels[:-1])] + upper
                 for i in range(len(leaves))]
        steps = pa.list_(pa.struct([("at", pa.int32()), ("run", pa.string())]))
        return pa.table({"tree": leaves["name"], "root": pa.array([way["node"][0].as_py()] * len(leaves), pa.string()),
                         "above": pa.array(above, steps)})

    return (roots.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block"))
            .applyInArrow(climb, f"tree string, root string, above {STEPS}"))
