"""Removal of long passages that an earlier document already holds.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller
doc_id; strings are judged on the input. The steps:

1. Every 50-byte window has an anchor: the 20-byte gram in it with the lowest hash. Equal
   windows have equal anchors, so only windows whose anchor occurs in several documents
   can repeat. Anchors are counted in packed arrays, partitioned by hash.
2. The text around each shared anchor goes to the anchor's partition. There the distinct
   pieces form two shards, each with its own Burrows-Wheeler transform. Merging these to
   a depth of 50 symbols yields the intervals of equal windows and with them the smallest
   document of each window.
3. The covered runs go back to their documents, which drop them.

Null texts count as empty. Rows without a doc_id are left out. Rows that share a doc_id
never repeat one another; each of their texts loses its own runs only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bwt, utf8

LENGTH = 50
GRAM = 20
BINS = 4096
CACHED = 1 << 16
MERGED = 1 << 15  # bytes whose transforms are merged at a time
PLACE = np.uint64((1 << 28) - 1)


def packed(*columns: np.ndarray) -> bytes:
    """Equally long integer columns, byte by byte, so that equal bytes lie together."""
    return b"".join(np.asarray(c, ">i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)


def unpacked(blobs: list[bytes], columns: int) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1))
             .view(">i8")[:, :, 0].astype(np.int64) for b in blobs if b]
    return np.concatenate(parts, axis=1) if parts else np.zeros((columns, 0), np.int64)


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """(text, anchor hash, first byte, end, content hash) of each run of windows with one anchor."""
    at, found = 0, [(np.zeros(0, np.int64),) * 5]
    while at < len(offsets) - 1:
        # So few texts at a time that the work stays in the processor's cache.
        end, begin = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CACHED, "right")) - 1), offsets[at]
        text, anchor, first, last, content = _few_pieces(data[begin:offsets[end]], offsets[at:end + 1] - begin)
        found.append((text + at, anchor, first + begin, last + begin, content))
        at = end
    return tuple(np.concatenate(column) for column in zip(*found))


def _few_pieces(data: np.ndarray, offsets: np.ndarray):
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    total = np.zeros(len(data) + 1, np.uint64)
    values = utf8.BYTE_VALUE.copy()
    values[65:91] = utf8.BYTE_VALUE[:26] * np.uint64(3)  # unlike in words, case counts here
    np.cumsum(values[data] * utf8.powers(utf8.BASE, len(data)), out=total[1:])
    back = utf8.powers(utf8.UNBASE, len(data) + 1)
    gram = utf8.mix((total[GRAM:] - total[:-GRAM]) * back[:len(data) - GRAM + 1])
    low = (gram & ~PLACE) | np.arange(len(gram), dtype=np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[span - width:span - width + n])
    at = (low & PLACE).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(n), "right") - 1 if len(offsets) > 2 else np.zeros(n, np.int64)
    whole = np.arange(n) + LENGTH <= offsets[text + 1]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [n]]) - 1
    first, last = first[whole[first]], last[whole[first]]
    end = last + LENGTH
    content = utf8.mix((total[end] - total[first]) * back[first] + (end - first).astype(np.uint64))
    return text[first], gram[at[first]].view(np.int64), first, end, content.view(np.int64)


def _texts(blobs: list[bytes]):
    unpack = zstandard.ZstdDecompressor()
    return pa.array([unpack.decompress(b) for b in blobs], pa.binary()).cast(pa.string())


def _versions(ids: np.ndarray, blobs: list[bytes]) -> np.ndarray:
    """Per row the place of its text among the different texts of its doc_id."""
    out = np.zeros(len(ids), np.int64)
    _, of, rows = np.unique(ids, return_inverse=True, return_counts=True)
    texts: dict[int, list[int]] = {}
    for row in np.flatnonzero(rows[of] > 1).tolist():
        texts.setdefault(int(of[row]), []).append(row)
    for own in texts.values():
        place = {blob: k for k, blob in enumerate(sorted({blobs[row] for row in own}))}
        out[own] = [place[blobs[row]] for row in own]
    return out


def removals(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, the removed runs (``starts``, ``ends``), the bytes ``kept`` and the text's MD5 ``digest`` of every document."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    to_part = lambda anchor: (utf8.mix(anchor.view(np.uint64)) % np.uint64(parts)).astype(np.int64)

    def by(key, *columns):
        """Rows of (key, packed columns) for each key in use."""
        order = np.argsort(key, kind="stable")
        cuts = np.searchsorted(key[order], np.arange(parts + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[k]:cuts[k + 1]]
            yield k, own, packed(*[c[own] for c in columns])

    def anchors(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            docs, found = [], []
            for row, data, offsets in utf8.chunks(batch.column(1)):
                text, anchor, *_ = _pieces(data, offsets)
                docs.append(ids[row + text])
                found.append(anchor)
            if not found:
                continue
            doc, anchor = np.concatenate(docs), np.concatenate(found)
            order = np.lexsort((doc, anchor))
            doc, anchor = doc[order], anchor[order]
            once = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])[:len(doc)]
            doc, anchor = doc[once], anchor[once]
            new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
            alone = new & np.concatenate([new[1:], [True]])[:len(anchor)]
            # What is shared within the batch is known here; one mark of it tells the other batches.
            rows = [(k, b, None) for k, _, b in by(to_part(anchor[new]), anchor[new], np.where(alone, doc, utf8.SHARED)[new])]
            rows += [(k, None, b) for k, _, b in by(doc[~alone] % parts, doc[~alone], anchor[~alone])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((),) * 3, (pa.int32(), pa.binary(), pa.binary()))], ["part", "seen", "shared"])

    def repeated(table: pa.Table) -> pa.Table:
        anchor, doc = unpacked(table.column("seen").to_pylist(), 2)
        order = np.argsort(anchor)
        anchor, doc = anchor[order], doc[order]
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)]
        alone = new & np.concatenate([new[1:], [True]])[:len(anchor)]
        told = ~alone & (doc != utf8.SHARED)
        rows = [(k, b) for k, _, b in by(doc[told] % parts, doc[told], anchor[told])]
        rows += [(table.column("part")[0].as_py(), b) for b in table.column("shared").to_pylist() if b]
        home, shared = zip(*rows) if rows else ((), ())
        return pa.table({"home": pa.array(home, pa.int32()), "shared": pa.array(shared, pa.binary())})

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [squeeze.compress((t or "").encode()) for t in batch.column(1).to_pylist()]
            home = pa.array(batch.column(0).to_numpy() % parts, pa.int32())
            yield pa.RecordBatch.from_arrays([home, batch.column(0), pa.array(texts, pa.binary())], ["at", "doc_id", "packed"])

    def cut(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """Send the pieces around shared anchors, each distinct one once, to the anchors' partitions."""
        doc_of, anchor_of = unpacked(shared.column("shared").to_pylist(), 2)
        known = np.unique(utf8.mix(anchor_of.view(np.uint64)) + doc_of.view(np.uint64))
        ids, out = texts.column("doc_id").to_numpy(), []
        squeeze = zstandard.ZstdCompressor(level=3)
        blobs = texts.column("packed").to_pylist()
        versions = _versions(ids, blobs)
        for at in range(0, len(blobs), 2000):
            for row, data, offsets in utf8.chunks(_texts(blobs[at:at + 2000])):
                text, anchor, first, end, content = _pieces(data, offsets)
                doc, version = ids[at + row + text], versions[at + row + text]
                key = utf8.mix(anchor.view(np.uint64)) + doc.view(np.uint64)
                held = np.flatnonzero(known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key) if len(known) else []
                if not len(held):
                    continue
                content, first, end, doc, version = content[held], first[held], end[held], doc[held], version[held]
                bin_of = (utf8.mix(anchor[held].view(np.uint64)) // np.uint64(parts) % np.uint64(BINS)).astype(np.int64)
                for part, own, places in by(to_part(anchor[held]), content, doc, version, first - offsets[text[held]]):
                    _, one = np.unique(content[own], return_index=True)
                    a, b = first[own][one], end[own][one]
                    spread = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
                    out.append((part, places, packed(content[own][one], b - a, bin_of[own][one]), squeeze.compress(data[spread].tobytes())))
        columns = zip(*out) if out else ((),) * 4
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("part", "places", "sizes", "bytes"), columns,
                                                              (pa.int32(), pa.binary(), pa.binary(), pa.binary()))})

    def compare(table: pa.Table) -> pa.Table:
        """The runs of each document that an earlier one holds, among the pieces of this partition."""
        content, doc, version, first = unpacked(table.column("places").to_pylist(), 4)
        sizes = table.column("sizes").to_pylist()
        name, size, bin_of = unpacked(sizes, 3)
        unpack = zstandard.ZstdDecompressor()
        data = np.concatenate([np.frombuffer(unpack.decompress(b), np.uint8) for b in table.column("bytes").to_pylist()])
        begin = np.cumsum(size) - size
        name, one = np.unique(name, return_index=True)
        begin, size, bin_of = begin[one], size[one], bin_of[one]
        of = np.searchsorted(name, content)
        earliest = np.full(len(name), np.iinfo(np.int64).max)
        np.minimum.at(earliest, of, doc)
        windows = size - LENGTH + 1
        starts = np.cumsum(windows) - windows
        least = np.empty(windows.sum(), np.int64)
        # Equal windows lie in equal bins; a few bins at a time fit the processor's cache.
        order = np.argsort(bin_of, kind="stable")
        turn = np.cumsum(np.bincount(bin_of, size, BINS))[bin_of[order]] // MERGED
        for own in np.split(order, np.flatnonzero(turn[1:] != turn[:-1]) + 1):
            n = windows[own]
            least[np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())] = _earliest_windows(
                data, begin[own], size[own], earliest[own])
        counts = windows[of]
        window = np.repeat(starts[of] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner = np.repeat(np.arange(len(of)), counts)
        gone = np.flatnonzero(least[window] < doc[owner])
        place = first[owner[gone]] + window[gone] - starts[of[owner[gone]]]
        owner = owner[gone]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)])[:len(owner)]
        a = np.flatnonzero(new)
        b = np.concatenate([a[1:], [len(owner)]])[:len(a)] - 1
        who = doc[owner[a]]
        return pa.table({"home": pa.array(who % parts, pa.int32()), "doc": who, "version": version[owner[a]], "first": place[a], "last": place[b] + LENGTH})

    def drop(texts: pa.Table, runs: pa.Table) -> pa.Table:
        doc, version, start, end = (runs.column(name).to_numpy() for name in ("doc", "version", "first", "last"))
        order = np.lexsort((start, version, doc))
        doc, version, start, end = doc[order], version[order], start[order], end[order]
        ids, blobs, unpack, out = texts.column("doc_id").to_numpy(), texts.column("packed").to_pylist(), zstandard.ZstdDecompressor(), []
        for i, own, blob in zip(ids.tolist(), _versions(ids, blobs).tolist(), blobs):
            text = np.frombuffer(unpack.decompress(blob), np.uint8)
            a, b = np.searchsorted(doc, i), np.searchsorted(doc, i, "right")
            a, b = a + np.searchsorted(version[a:b], own), a + np.searchsorted(version[a:b], own, "right")
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, np.minimum(start[a:b], len(text)), 1)
            np.add.at(edge, np.minimum(end[a:b], len(text)), -1)
            gone = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
            turns = np.flatnonzero(gone[1:] != gone[:-1])
            out.append((i, len(text), turns[::2].tolist(), turns[1::2].tolist(), text[~gone[1:-1]].tobytes(),
                        hashlib.md5(text).hexdigest()))
        columns = zip(*out) if out else ((),) * 6
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.string())
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "n_bytes", "starts", "ends", "kept", "digest"), columns, kinds)})

    texts = documents.mapInArrow(pack, "at int, doc_id long, packed binary").repartition("at")
    shared = (documents.mapInArrow(anchors, "part int, seen binary, shared binary").groupBy("part")
              .applyInArrow(repeated, "home int, shared binary"))
    pieces = texts.groupBy("at").cogroup(shared.groupBy("home")).applyInArrow(
        cut, "part int, places binary, sizes binary, bytes binary")
    runs = pieces.groupBy("part").applyInArrow(compare, "home int, doc long, version long, first long, last long")
    return texts.groupBy("at").cogroup(runs.groupBy("home")).applyInArrow(
        drop, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary, digest string")


def _earliest_windows(data: np.ndarray, begin: np.ndarray, size: np.ndarray, earliest: np.ndarray) -> np.ndarray:
    """The smallest document of every window of the given strings, string by string."""
    symbols, places = [], []
    for half in (np.arange(0, len(size), 2), np.arange(1, len(size), 2)):
        n = size[half] + 1
        start = np.cumsum(n) - n
        spread = np.repeat(begin[half] - start, n) + np.arange(n.sum())
        text = data[np.minimum(spread, len(data) - 1)] + np.uint8(1)  # no UTF-8 text has byte 255
        text[start + n - 1] = 0
        symbols.append(text)
        places.append((np.repeat(half, n), np.arange(len(text)) - np.repeat(start, n)))
    grams = bwt.grams(symbols)
    orders = [bwt.suffix_order(g, LENGTH) for g in grams]
    shards = [(who[order], where[order]) for (who, where), order in zip(places, orders)]
    from_right, interval = bwt.merge(*map(bwt.transform, grams, orders), LENGTH)
    owner, place = np.empty(len(interval), np.int64), np.empty(len(interval), np.int64)
    for mask, (who, where) in zip((~from_right, from_right), shards):
        owner[mask], place[mask] = who, where
    whole = place + LENGTH <= size[owner]
    owner, place, interval = owner[whole], place[whole], interval[whole]
    groups = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    least = np.minimum.reduceat(earliest[owner], groups)
    windows = size - LENGTH + 1
    out = np.empty(windows.sum(), np.int64)
    out[(np.cumsum(windows) - windows)[owner] + place] = np.repeat(least, np.diff(np.concatenate([groups, [len(owner)]])))
    return out


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages, in the columns of ``documents``.

    A character that loses some of its bytes goes as a whole; texts that lose everything stay, empty.
    """
    kept = removals(documents).select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"),
                                      F.try_validate_utf8(F.col("kept").cast("string")).alias("__whole"),
                                      F.make_valid_utf8(F.col("kept").cast("string")).alias("__kept")).dropDuplicates(["__id", "__digest"])
    text = F.coalesce("__whole", F.translate("__kept", "�", ""), F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    # Rows that share a doc_id can hold different texts.
    same = (F.col("doc_id") == F.col("__id")) & (F.md5(F.coalesce("text", F.lit("")).cast("binary")) == F.col("__digest"))
    joined = documents.join(kept, same, "left")
    return joined.select([new[c].alias(c) if c in new else F.col(c) for c in documents.columns])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    found = removals(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
