"""Manifests, conversation repair and sharding against brute-force versions on small, made-up rows."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import manifest, shards, turns

FIELDS = ["doc_id", "source", "text"]


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    texts = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return digest(["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climbed(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root of a tree, and per leaf its place and the whole run of siblings on each level."""
    level, ways, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for i, place in enumerate(at):
            ways[i].append((place % fanout, runs[place // fanout]))
        at, level = [place // fanout for place in at], [digest(run) for run in runs]
    return level[0], ways


@pytest.mark.parametrize(("fanout", "height", "n"), [(2, 1, 45), (3, 1, 60), (16, 3, 45)])
def test_manifest_matches_a_tree_built_in_one_place(spark, fanout, height, n):
    rng = random.Random(n)
    rows = [{"doc_id": i * 7 % 1000, "source": rng.choice(["a", "a", "a", "é", None, "", "b"]), "n": i,
             "text": rng.choice([None, "", "Same", f"Text {i} ß", "x" * 5000])} for i in range(n)]
    rows += [dict(rows[3]), {**rows[5], "text": "another text of the same doc_id"}, {"doc_id": None, "source": "one", "n": 0, "text": None}]
    trees: dict = {}
    for row in rows:
        trees.setdefault(row["source"], []).append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for source in sources:
        trees[source].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    built = [climbed([leaf(r) for r in trees[s]], fanout) for s in sources]
    root, tops = climbed([subroot for subroot, _ in built], fanout)
    want = Counter()
    for source, (subroot, ways), top in zip(sources, built, tops):
        for row, way in zip(trees[source], ways):
            node = leaf({**row, "text": row["text"] and row["text"].lower()})
            for at, run in way + top:
                node = digest([*run[:at], node, *run[at + 1:]])
            siblings = [d for at, run in way + top for i, d in enumerate(run) if i != at]
            want[row["doc_id"], leaf(row), subroot, root, digest(siblings), node, node == root, "".join(siblings)] += 1
    table = spark.createDataFrame([(r["doc_id"], r["source"], r["text"], r["n"], "clash", "clash") for r in rows],
                                  "doc_id long, source string, text string, n long, leaf string, root string")
    got = manifest.manifest(table.withColumn("copy", F.lower("text")).repartition(5), FIELDS, received={"text": "copy"},
                            fanout=fanout, height=height, siblings=True)
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "siblings"]
    assert Counter(map(tuple, got.select(names).collect())) == want


def test_one_row_is_its_own_root_and_no_rows_have_no_manifest(spark):
    one = spark.createDataFrame([(1, "a", "b")], "doc_id long, source string, text string")
    row = manifest.manifest(one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha256().hexdigest()
    assert manifest.manifest(one.where("false"), FIELDS).count() == 0


def cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cheapest edits by a best-first search over whole edit sequences; ties go to the least letters."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, list(lines)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        spoken = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, letters + "I", at, spoken[0], (*lines, f"{spoken}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            late = 5 * (fault == "truncated")
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in follows[last]:
                    heapq.heappush(queue, (cost + late, letters + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(queue, (cost + 1 + late, letters + "R", at + 1, spoken[0], (*lines, f"{spoken}:{text}")))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged, counts = set(), [], Counter()
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0d]", text)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else None if end[0] in ".!?" else "truncated")
        seen.add((role, text))
        counts[fault] += 1
        judged.append((role, text, fault))
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, letters, lines = cheapest(judged)
    return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, letters,
            sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict:
    """Conversations made up for the test, most of them damaged."""
    rng = random.Random(3)
    roles, texts = ["user", "assistant"] * 4 + ["system", None, "", "tool"], ["Yes.", "No!", "Why?", "cut", "", None, "\t ", "So. \n"]
    made = {None: [(0, "user", "Hello."), (1, "assistant", "Hello!")]}
    for conv in range(150):
        made[conv] = [(rng.choice([at, at, at, None, at + 2]), rng.choice(roles), rng.choice([f"Turn {rng.random()}.", *texts]))
                      for at in range(rng.randint(1, 9))]
    made[200] = [(at, rng.choice(roles[:3]), f"{at} " + rng.choice(texts[:4])) for at in range(25_000)]
    return made


def test_repair_matches_a_search_over_edits(spark, conversations):
    rows = [(conv, turn, role, text, 1) for conv, some in conversations.items() for turn, role, text in some]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edits int").repartition(7)
    ids = table.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in turns.repair_report(table, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert got == {conv: expected(some) for conv, some in conversations.items()}

    lines: dict = {}
    for r in turns.repaired_turns(table).orderBy("position").collect():
        assert r.position == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in got} == {c: r[-1] for c, r in got.items()}
    assert turns.repair_report(table.where("false")).count() == turns.repaired_turns(table.where("false")).count() == 0


def test_matrix_meets_both_sizes_and_follows_the_hypergeometric_law():
    draws = np.array([shards.communication_matrix([30, 0, 50, 20], [34, 33, 33], seed)[0] for seed in range(4000)])
    matrix = shards.communication_matrix([30, 0, 50, 20], [34, 33, 33], 1)
    assert matrix.sum(axis=1).tolist() == [30, 0, 50, 20] and matrix.sum(axis=0).tolist() == [34, 33, 33]
    assert abs(draws[:, 0].mean() - 10.2) < 0.2
    assert abs(draws[:, 0].var() - 30 * 0.34 * 0.66 * 70 / 99) < 0.4
    huge = shards.communication_matrix([3_000_000_000, 1], [1_500_000_001, 1_500_000_000], 2)
    assert huge.sum(axis=0).tolist() == [1_500_000_001, 1_500_000_000] and (huge >= 0).all()


def test_shuffle_is_exact_uniform_and_repeatable(spark):
    rows = [(i % 900, None if i % 9 == 0 else "same" if i % 3 else f"text {i}", i % 7, 5) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n int, slot int")
    first = shards.shuffled(table.repartition(3), shards=7, rows_per_part=100)
    got = first.collect()
    assert Counter((r.doc_id, r.text, r.n) for r in got) == Counter(r[:3] for r in rows)
    for shard in range(7):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(143 if shard < 6 else 142))
    again = shards.shuffled(table.repartition(6), shards=7, rows_per_part=100).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    # Neither the shard nor the slot follows the order of the ids.
    for value in ("shard", "slot"):
        assert abs(np.corrcoef([r.doc_id for r in got], [r[value] for r in got])[0, 1]) < 0.1
    assert shards.shuffled(table.where("false")).count() == 0


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    table = spark.range(300).withColumn("text", F.concat(F.lit("t"), "id"))
    shards.write_shards(table, f"{tmp_path}/out", shards=3, rows_per_part=50)
    read = spark.read.parquet(f"{tmp_path}/out")
    assert {r.shard: r["count"] for r in read.groupBy("shard").count().collect()} == {0: 100, 1: 100, 2: 100}
    assert sorted(r.id for r in read.collect()) == list(range(300))
