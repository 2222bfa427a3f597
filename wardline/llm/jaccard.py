"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two documents link when their sets of distinct five-word shingles overlap by 75 % or
more of their union. The join works in these steps:

1. A document can only have a partner if at most a quarter of its shingles occur
   nowhere else. That is tested on the half of all hash values that is lowest; the
   documents that fail leave the join for good.
2. Shingles are ordered from rare to frequent. Documents with the same prefix (the
   rarest quarter) and size form one group, or several if they do not all link with one
   another. Groups that share a prefix shingle and whose sizes and positions leave room
   for enough overlap are candidates.
3. The members of candidate groups are compared on their whole sets. First each group
   only meets one leader per shared shingle, so a large family of copies joins up in
   linear time. Then every document meets all others that share a prefix shingle but are
   still in another component, in blocks of whole sets.

A text with fewer than five words counts as one shingle; one without words has none and
links with nothing, as do null texts. Rows that share a doc_id are one document; rows
without one are left out. Only doc_id and text are read, so other columns cannot clash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import utf8
from wardline.llm.components import components
from wardline.llm.scratch import kept, passing

WORDS = 5
PERCENT = 75
COUNTER_BITS = 21
LEADER_ROUNDS = 2
BLOCK_SHINGLES = 1 << 17
PROBES = 1000
FLUSH = 1 << 21
STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array):
    """The sorted distinct shingle hashes of every text, in order."""
    for _, data, offsets in utf8.chunks(column):
        starts, ends = utf8.words(data, offsets)
        word = utf8.word_hashes(data, starts, ends)
        runs = word.copy()
        for k in range(1, WORDS):
            runs[:-k] = runs[:-k] * STEP + word[k:] if k < len(word) else runs[:-k]
        runs = utf8.mix(runs)
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            if b - a >= WORDS:
                own = np.sort(runs[a:b - WORDS + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for i in range(a, b):
                    whole = utf8.mix(whole * STEP + word[i:i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, highest bytes first: runs of zeros that shuffles compress away."""
    return values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplaned(data: bytes, rows: int = 1) -> np.ndarray:
    """The integers that ``_planes`` wrote, as ``rows`` rows of equal length."""
    planes = np.frombuffer(data, np.uint8).reshape(rows, 8, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view(">i8")[:, :, 0].astype(np.int64)


def _possible(documents: DataFrame) -> DataFrame:
    """Per document its set size and whether it can have a partner at all."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = np.uint64((1 << 63) // parts + 1)
    schema = "part int, hashes binary, docs binary, stats binary"
    names = ["part", "hashes", "docs", "stats"]

    def flush(ids, sizes, sampled, low):
        owner = np.repeat(np.arange(len(ids)), sampled)
        h = np.concatenate(low)
        order = np.argsort(h)
        h, owner = h[order], owner[order]
        new = np.concatenate([[True], h[1:] != h[:-1]])
        alone = new & np.concatenate([new[1:], [True]])
        shared = np.bincount(owner[~alone], minlength=len(ids))
        # A shingle that is shared here travels once, without a document.
        docs = np.where(alone, ids[owner], utf8.SHARED)[new]
        h = h[new]
        part = (h // width).astype(np.int64)
        rest = (h % width >> np.uint64(max(0, int(width).bit_length() - 32))).astype(np.uint32)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        stats = np.stack([ids, sizes, sampled, shared]).astype(np.int64)
        rows = [(p, rest[a:b].tobytes(), _planes(docs[a:b]), None)
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        rows.append((int(ids[0] % parts), b"", b"", stats.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names)

    def spread(batches):
        ids, low, sizes = [], [], []
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                ids.append(doc)
                sizes.append(len(own))
                low.append(own[:np.searchsorted(own, np.uint64(1 << 63))])
                if len(ids) % 256 == 0 and sum(map(len, low)) > FLUSH:
                    yield flush(np.array(ids), sizes, [len(x) for x in low], low)
                    ids, low, sizes = [], [], []
        if ids:
            yield flush(np.array(ids), sizes, [len(x) for x in low], low)

    def count(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()])
        docs = np.concatenate([_unplaned(x)[0] for x in table.column("docs").to_pylist()])
        order = np.argsort(hashes)
        hashes, docs = hashes[order], docs[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
        alone = new & np.concatenate([new[1:], [True]]) if len(hashes) else new
        ids, n = np.unique(docs[~alone & (docs != utf8.SHARED)], return_counts=True)
        stats = [np.frombuffer(x, np.int64).reshape(4, -1) for x in table.column("stats").to_pylist() if x]
        zero = np.zeros(len(ids), np.int64)
        found = np.concatenate([np.stack([ids, zero, zero, n]), *stats], axis=1)
        home = found[0] % parts
        found, home = found[:, np.argsort(home, kind="stable")], np.sort(home)
        cuts = np.searchsorted(home, np.arange(parts + 1))
        rows = [(p, b"".join(map(_planes, found[:, a:b]))) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        home, counts = zip(*rows) if rows else ((), ())
        return pa.table({"home": pa.array(home, pa.int32()), "counts": pa.array(counts, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        ids, n, sampled, shared = np.concatenate(
            [_unplaned(x, 4) for x in table.column("counts").to_pylist()], axis=1)
        known, at = np.unique(ids, return_inverse=True)
        size, missing = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        np.maximum.at(size, at, n)
        np.add.at(missing, at, sampled - shared)
        possible = (size > 0) & (missing <= size * (100 - PERCENT) // 100)
        return pa.table({"doc_id": known, "n_shingles": size, "possible": possible})

    return (documents.mapInArrow(spread, schema).groupBy("part").applyInArrow(count, "home int, counts binary")
            .groupBy("home").applyInArrow(total, "doc_id long, n_shingles long, possible boolean"))


def _packed(documents: DataFrame) -> DataFrame:
    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([squeeze.compress((t or "").encode()) for t in batch.column(1).to_pylist()],
                                           pa.binary())], ["doc_id", "packed"])

    return documents.mapInArrow(pack, "doc_id long, packed binary")


def _sets(packed: pa.Array):
    unpack = zstandard.ZstdDecompressor()
    for at in range(0, len(packed), 500):
        yield from shingle_sets(pa.array([unpack.decompress(x.as_py()) for x in packed[at:at + 500]],
                                         pa.binary()).cast(pa.string()))


def _frequencies(texts: DataFrame) -> np.ndarray:
    """Counters of shingle occurrences by hash; a fixed few megabytes at any size."""
    piece = 1 << 14

    def tally(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for own in _sets(batch.column(0)):
                np.add.at(total, own >> np.uint64(64 - COUNTER_BITS), 1)
        for at in range(0, len(total), piece):
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total[at:at + piece].astype(np.int64).tobytes()])],
                                             ["at", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist())
        return pa.table({"at": table.column("at")[:1], "counts": pa.array([total.tobytes()])})

    out = np.zeros(1 << COUNTER_BITS, np.int64)
    for row in texts.select("packed").mapInArrow(tally, "at long, counts binary").groupBy("at").applyInArrow(
            add, "at long, counts binary").collect():
        out[row["at"]:row["at"] + piece] = np.frombuffer(row["counts"], np.int64)
    return out


def _prefixes(texts: DataFrame) -> DataFrame:
    """Per document its set's digest, size, prefix (rarest shingles first) and group."""
    counts = texts.sparkSession.sparkContext.broadcast(_frequencies(texts))

    def prefix(batches):
        frequency = counts.value
        for batch in batches:
            rows = []
            for own in _sets(batch.column(1)):
                n = len(own)
                often = frequency[own >> np.uint64(64 - COUNTER_BITS)]
                first = own[np.lexsort((own, often))[:n - -(-n * PERCENT // 100) + 1]].view(np.int64)
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                group = hashlib.blake2b(first.tobytes() + n.to_bytes(8, "big"), digest_size=16).digest()
                rows.append((digest, n, first, group))
            digest, n, first, group = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digest, pa.binary()), pa.array(n, pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(group, pa.binary())],
                ["doc_id", "digest", "n", "prefix", "grp"])

    return texts.select("doc_id", "packed").mapInArrow(
        prefix, "doc_id long, digest binary, n long, prefix array<long>, grp binary")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with whether their whole sets reach the threshold."""
    def compare(batches):
        for batch in batches:
            linked = []
            for x, y in zip(_sets(batch.column("left")), _sets(batch.column("right"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= PERCENT * (len(x) + len(y) - both) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                             ["a", "b", "linked"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("packed").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("packed").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long, linked boolean")


def links(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per document its set size, links that connect every pair of linked documents)."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sizes = kept(_possible(documents), "shingle-counts")
    with passing(documents.sparkSession) as keep:
        texts = keep(_packed(documents).join(sizes.where("possible").select("doc_id"), "doc_id"), "shingle-texts")
        described = keep(_prefixes(texts), "shingle-prefixes")
        # Documents with equal sets are one from here on, known by the smallest doc_id.
        same = described.groupBy("digest").agg(F.min("doc_id").alias("a"), F.first("grp").alias("grp"))
        found = described.join(same, "digest").where("a != doc_id").select("a", F.col("doc_id").alias("b"))
        members = keep(same.select(F.col("a").alias("member"), "grp"), "shingle-members")
        found = kept(found.union(_inside(members, texts)), "found-links")
        label = components(found)
        groups = keep(described.groupBy("grp").agg(F.min("doc_id").alias("first"), F.first("n").cast("int").alias("n"),
                                                   F.first("prefix").alias("prefix")), "shingle-groups")
        # Members of a group that do not link go on apart: g stands for those in one component.
        placed = members.join(label, members.member == label.id, "left").select(
            "member", "grp", F.coalesce("component_id", "member").alias("part"))
        parts = placed.groupBy("grp", "part").agg(F.min("member").alias("g"))
        member_of = keep(placed.join(parts, ["grp", "part"]).select("g", "member"), "shingle-members")
        others = keep(parts.join(groups.select("grp", "first"), "grp").where("g != first").select("first", "g"), "shingle-parts")
        postings = groups.select(F.col("first").alias("g"), "n", F.posexplode("prefix").alias("pos", "shingle"))
        several = postings.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1").select("shingle")
        postings = keep(postings.join(several, "shingle").select("g", "n", "pos", "shingle"), "shingle-postings")
        apart = postings.withColumnRenamed("g", "first").join(others, "first").select("g", "n", "pos", "shingle")
        postings = postings.union(keep(apart, "shingle-postings"))
        for turn in range(LEADER_ROUNDS):
            now, spread = _open(postings, label if turn == 0 else components(found), turn)
            pairs = (now.where("g != leader").join(spread.select("shingle", F.col("c").alias("c2")), "shingle").where("c != c2")
                     .select(F.least("g", "leader").alias("g1"), F.greatest("g", "leader").alias("g2")).distinct())
            expanded = pairs.join(member_of.toDF("g1", "a"), "g1").join(member_of.toDF("g2", "b"), "g2").select("a", "b")
            found = found.union(kept(_verified(expanded, texts).where("linked").select("a", "b"), "found-links"))
        now, _ = _open(postings, components(found), LEADER_ROUNDS)
        return sizes, found.union(kept(_across(keep(now, "open-postings"), member_of, texts), "found-links"))


def _open(postings: DataFrame, label: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Postings of shingles whose groups are in several components ``c``, and each such shingle's leader."""
    now = (postings.join(label, postings.g == label.id, "left")
           .select("g", "n", "pos", "shingle", F.coalesce("component_id", "g").alias("c")))
    first = F.struct(F.xxhash64("c", F.lit(turn)), "g", "c")
    spread = (now.groupBy("shingle").agg(F.min("c").alias("c1"), F.max("c").alias("c2"), F.min(first).alias("first"))
              .where("c1 != c2").select("shingle", F.col("first.g").alias("leader"), F.col("first.c").alias("c")))
    return now.join(spread.select("shingle", "leader"), "shingle"), spread


def _across(now: DataFrame, member_of: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between groups of different components: the smaller one's groups meet the larger one in blocks."""
    groups = now.select("g", "n", "c").distinct()
    weight = groups.groupBy("c").agg(F.sum("n").alias("weight"))
    blocks = F.pmod(F.xxhash64("g"), 1 + F.floor(F.col("weight") / BLOCK_SHINGLES))
    now = now.join(weight, "c").withColumn("block", blocks)
    room = F.col("n") - F.col("pos")
    held = now.groupBy("shingle", "c", "weight", "block").agg(F.min("n").alias("least"), F.max(room).alias("room"))
    asks = now.select("shingle", "g", "n", room.alias("own"), F.col("c").alias("c1"), F.col("weight").alias("w1"))
    smaller = (F.col("c1") != F.col("c")) & (F.struct("w1", "c1") < F.struct("weight", "c"))
    # With the first shared shingle at this place, no more than the rest of either set can overlap.
    fits = F.least("own", "room") * (100 + PERCENT) >= PERCENT * (F.col("n") + F.col("least"))
    asks = kept(asks.join(held, "shingle").where(smaller & fits).select("g", "c", "block").distinct(), "open-probes")
    turns = asks.groupBy("c", "block").agg(F.count("*").alias("probes")).withColumn(
        "turns", F.floor(F.col("probes") / PROBES) + 1).drop("probes")
    packed = texts.withColumnRenamed("doc_id", "member")
    probes = (asks.join(turns, ["c", "block"]).withColumn("turn", F.pmod(F.xxhash64("g"), F.col("turns")))
              .join(member_of, "g").join(packed, "member").select("c", "block", "turn", "member", "packed"))
    owners = now.select("g", "c", "block").distinct().join(turns, ["c", "block"])
    stock = (owners.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
             .join(member_of, "g").join(packed, "member")
             .select("c", "block", "turn", F.col("member").alias("other"), F.col("packed").alias("set")))

    def meet(asking: pa.Table, stock: pa.Table) -> pa.Table:
        a, b = [], []
        if asking.num_rows and stock.num_rows:
            sets = list(_sets(stock.column("set").combine_chunks()))
            sizes, ids = np.array([len(x) for x in sets]), stock.column("other").to_numpy()
            owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            for doc, own in zip(asking.column("member").to_pylist(), _sets(asking.column("packed").combine_chunks())):
                first, last = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
                hits = np.concatenate([owner[i:j] for i, j in zip(first.tolist(), last.tolist()) if j > i] or [owner[:0]])
                both = np.bincount(hits, minlength=len(sets))
                linked = ids[100 * both >= PERCENT * (len(own) + sizes - both)]
                a += [doc] * len(linked)
                b += linked.tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ("c", "block", "turn")
    return probes.groupBy(*keys).cogroup(stock.groupBy(*keys)).applyInArrow(meet, "a long, b long")


def _inside(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between different sets within one group."""
    pairs = (members.toDF("a", "grp").join(members.toDF("b", "grp"), "grp").where("a < b").select("a", "b"))
    return _verified(pairs, texts).where("linked").select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document."""
    sizes, found = links(documents)
    label = components(found).withColumnRenamed("id", "doc_id")
    return sizes.select("doc_id", "n_shingles").join(label, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
