"""SentencePiece encoding and decoding with an automaton over the pieces.

An Aho-Corasick automaton reports every piece that ends at each position, longest
first along its output links; one pass relaxes the best segmentation of the prefix
that ends there. In a unigram model the best one has the highest sum of scores. In a
byte-pair model the merges leave exactly one segmentation per prefix: a piece may
follow another if merging the two on their own keeps them apart. Characters that no
piece covers become byte pieces, or the unknown piece where a model has none.

Null and empty texts encode to no ids. Decoding restores every text exactly, except
that U+2581, which stands for a space inside the model, comes back as a space.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.columns import with_batches

SPACE = "▁"
REMEMBERED = 500_000
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


class _Units(dict):
    """Ids of the text units seen last, as bytes; bounded, as it starts anew when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit):
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.encode(unit), np.int32).tobytes()
        if len(unit) <= 64:
            self[unit] = ids
        return ids


class Codec:
    """Encoder and decoder for the model file with the given content."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kind, rules = proto.trainer_spec.model_type, proto.normalizer_spec
        if kind not in (UNIGRAM, BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only unigram and byte-pair models that keep texts as they are can be used")
        self.lead = SPACE if rules.add_dummy_prefix else ""
        self.score, self.id = {}, {}
        self.bytes = [p.piece.encode() for p in proto.pieces]
        self.fallback = {}
        self.unknown = 0
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type in (NORMAL, USER_DEFINED):
                self.id[p.piece], self.score[p.piece] = i, p.score
                self.automaton.add_word(p.piece, (len(p.piece), i, p.score))
            elif p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self.fallback[value], self.bytes[i] = i, bytes([value])
            elif p.type == UNKNOWN:
                self.unknown = i
                self.bytes[i] = " ⁇ ".encode()
            else:
                self.bytes[i] = b""
        self.automaton.make_automaton()
        self.piece = {i: p for p, i in self.id.items()}
        self.least = min(self.score.values(), default=0.0) - 10
        # No piece runs over a space into the next word, so words can be encoded one by one.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.id)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall
        self.units = _Units(self._bpe if kind == BPE else self._unigram)
        self.known = {p for p in self.id if len(p) == 1}
        self.neighbours: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list] = {}

    def _tree(self, text: str):
        """How merging builds a text: (text, score, time, left, right) from the last merge down.

        Merges run from the highest score to the lowest, and a merge whose parts come late
        happens late, so its time is the lowest score at or below it.
        """
        parts = [(char, np.inf, np.inf, None, None) for char in text]
        while len(parts) > 1:
            score, i = max((self.score.get(a[0] + b[0], -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            a, b = parts[-i:2 - i]
            parts[-i:2 - i] = [(a[0] + b[0], score, min(score, a[2], b[2]), a, b)]
        return parts[0]

    def _edge(self, piece: int, side: int) -> list | None:
        """The parts of a piece that touch its left (3) or right (4) end, from the whole down."""
        if (piece, side) not in self.edges:
            part, parts = self._tree(self.piece[piece]), []
            while part:
                parts.append(part[:3])
                part = part[side]
            self.edges[piece, side] = parts
        return self.edges[piece, side]

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging keeps the two pieces side by side: no merge across comes first."""
        a, b = self._edge(left, 4), self._edge(right, 3)
        if not a or not b:  # merges never build the piece
            return False
        i, j = len(a) - 1, len(b) - 1
        while True:
            across = self.score.get(a[i][0] + b[j][0])
            steps = [(min(a[i][2], b[j][2], across), across, 1)] if across is not None else []
            if i:
                steps.append((a[i - 1][2], a[i - 1][1], 2))
            if j:
                steps.append((b[j - 1][2], b[j - 1][1], 0))
            if not steps:
                return True
            first = max(steps)[2]
            if first == 1:
                return False
            i, j = (i - 1, j) if first else (i, j - 1)

    def _bytes_of(self, char: str) -> list[int]:
        return [self.fallback.get(b, self.unknown) for b in char.encode()] if self.fallback else [self.unknown]

    def _bpe(self, text: str) -> list[int]:
        last: list = [None] * (len(text) + 1)  # the piece that ends here; -1: a character without one
        last[0] = -1
        length = [1] * (len(text) + 1)
        for i, char in enumerate(text) if not self.known.issuperset(text) else ():
            if char not in self.known:
                last[i + 1] = -1
        known = self.neighbours
        for end, (size, piece, _) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - size]
                if before is None:
                    continue
                if before >= 0:
                    pair = before << 32 | piece
                    fits = known.get(pair)
                    if fits is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        fits = known[pair] = self._apart(before, piece)
                    if not fits:
                        continue
                last[end], length[end] = piece, size
        return self._walk(text, last, length)

    def _unigram(self, text: str) -> list[int]:
        best = [-np.inf] * (len(text) + 1)
        best[0] = 0.0
        last, length = [-1] * (len(text) + 1), [1] * (len(text) + 1)
        matches, at = self.automaton.iter(text), 0
        end, match = next(matches, (len(text), None))
        for at, char in enumerate(text):
            if char not in self.known:  # it can stand alone, at a price
                best[at + 1] = best[at] + self.least
            while end == at:
                size, piece, score = match
                total = best[end + 1 - size] + score
                if total > best[end + 1]:
                    best[end + 1], last[end + 1], length[end + 1] = total, piece, size
                end, match = next(matches, (len(text), None))
        return self._walk(text, last, length)

    def _walk(self, text: str, last: list, length: list) -> list[int]:
        ids, at = [], len(text)
        while at:
            if last[at] < 0:
                ids.extend(reversed(self._bytes_of(text[at - 1])))
            else:
                ids.append(last[at])
            at -= length[at]
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        units = self.split((self.lead + text).replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.units.__getitem__, units)), np.int32)

    def decode(self, ids) -> str:
        text = b"".join(map(self.bytes.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")
        return text.removeprefix(self.lead).replace(SPACE, " ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """One codec per Python process, so that later tasks find its memory warm."""
    return Codec(model)


def _codecs(df: DataFrame, model: str):
    with open(model, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    return lambda: _codec(content.value)


def encode(df: DataFrame, model: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the piece ids of every text; ``model`` is a file that the driver can read."""
    codec = _codecs(df, model)

    def start():
        c = codec()

        def compute(batch):
            ids = [c.encode(t.as_py()) for t in batch.column(text)]
            ends = np.cumsum([0, *map(len, ids)])
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))]

        return compute

    return with_batches(df, {into: "array<int>"}, start)


def decode(df: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of every list of piece ids; null lists give empty texts."""
    codec = _codecs(df, model)

    def start():
        c = codec()
        return lambda batch: [pa.array([c.decode(x.values.to_numpy()) if x.is_valid else ""
                                        for x in batch.column(ids)], pa.string())]

    return with_batches(df, {into: "string"}, start)


def document_pieces(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document and tell whether its ids decode to the same text.

    ``model`` defaults to the byte-pair model in the folder that TOKENIZER_DIR names.
    """
    return encoded(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), model)


def encoded(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Replace the text by its ids, their number, and whether decoding restores the text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = _codecs(documents, model)

    def start():
        c = codec()

        def compute(batch):
            texts = batch.column("text").to_pylist()
            ids = [c.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)])
            same = [c.decode(i) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            return [lists, pa.array(np.diff(ends), pa.int32()), pa.array(same)]

        return compute

    return with_batches(documents, {"ids": "array<int>", "n_ids": "int", "restored": "boolean"}, start).drop("text")
