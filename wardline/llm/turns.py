"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty or an optional system turn followed by pairs of a user's
and an assistant's turn. Blank and repeated turns must go, and a text that breaks off
is better dropped than kept. Among the cheapest edits, the ASCII-least sequence of
their initials wins: Delete, Insert, Keep, Rerole.

Turns are dealt out by conversation and sorted by turn, so that a conversation streams
through one task in Arrow batches. The first pass runs from the last turn to the first.
It carries the cost of the rest of the conversation for each role that may come before,
and leaves one byte per turn: the best edit after each of them. The second pass runs
forward and follows these bytes. Between the passes Spark sorts the turns back and
spills what does not fit, so a giant conversation needs no more memory than a short
one, apart from one letter per edit in its result.

A null role or text counts as one space. Turns without a number come first; turns that
share one are ordered by role and text. A null conversation id is one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.columns import with_batches

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
LETTERS = "DIKR"  # ascending, so that the smaller code wins a tie
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\x0b\f\r"

# What may come before a turn: nothing, a system turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SPOKEN = [USER, USER, ASSISTANT, USER]  # the turn that an insertion or a new role gives
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40


def _with_inserts(options: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Let each state also insert a turn first; two insertions in a row are the most that pay."""
    for _ in range(3):
        options = [min(own, (INSERT + options[SPOKEN[state]][0], 1)) for state, own in enumerate(options)]
    return options


def _step(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from those after it (both above their least), and the best edits as one byte."""
    late = CUT_SHORT if fault == TRUNCATED else 0
    options = []
    for state in range(4):
        ways = [(DELETE + rest[state], 0)]
        if fault not in (BLANK, DUPLICATE):
            if initial in AFTER[state]:
                ways.append((late + rest[AFTER[state][initial]], 2))
            ways.append((REROLE + late + rest[SPOKEN[state]], 3))
        options.append(min(ways))
    options = _with_inserts(options)
    least = min(cost for cost, _ in options)
    return tuple(cost - least for cost, _ in options), sum(code << 2 * state for state, (_, code) in enumerate(options))


END = tuple(cost for cost, _ in _with_inserts([(0, 0), (NEVER, 0), (NEVER, 0), (0, 0)]))


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault: blank, duplicate of an earlier one, or truncated."""
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return given.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def _planned(turns: DataFrame) -> DataFrame:
    """The turns in order within their task, each with ``edits``: the best edit after each possible state."""
    last_first = [F.desc("conv_id"), *[F.desc(c) for c in ("turn", "role", "text", "copy")]]

    def start():
        conversation, rest, left = object(), END, 0
        known: dict[tuple, tuple] = {}  # relative costs take few values, so few steps are worked out

        def plan(batch: pa.RecordBatch) -> list:
            nonlocal conversation, rest, left
            edits, lefts = [], []
            for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
                if conv_id != conversation:
                    conversation, rest, left = conv_id, END, 0
                here = rest, role[:1], fault
                if here not in known:
                    known[here] = _step(*here)
                rest, best = known[here]
                left += 1
                edits.append(best)
                lefts.append(left)
            return [pa.array(edits, pa.int16()), pa.array(lefts, pa.int64())]

        return plan

    planned = with_batches(_faults(turns).sortWithinPartitions(*last_first), {"edits": "smallint", "left": "long"}, start)
    return planned.sortWithinPartitions("conv_id", F.desc("left"))


def _edited(state: int, edits: int | None, role: str) -> Iterator[tuple[str, int, str]]:
    """(letter, state after it, role) of the edits at one turn, or after the last one if ``edits`` is None."""
    while True:
        if edits is None:
            if state in (START, ASSISTANT):
                return
            code = 1
        else:
            code = edits >> 2 * state & 3
        if code in (1, 3):
            state = SPOKEN[state]
            role = NAMES[state] if code == 3 else role
        elif code == 2:
            state = AFTER[state][role[:1]]
        yield LETTERS[code], state, NAMES[state] if code == 1 else role
        if code != 1:
            return


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 0, role, text and edit (Insert, Keep or Rerole) per turn."""
    kind = turns.schema["conv_id"].dataType

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, at = START, 0
        for batch in batches:
            out: list[tuple] = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "edits", "left")))
            for conv_id, role, text, edits, left in rows:
                for ends in (edits, None) if left == 1 else (edits,):
                    for letter, state, new in _edited(state, ends, role):
                        if letter != "D":
                            out.append((conv_id, at, new, "" if letter == "I" else text, letter))
                            at += 1
                if left == 1:
                    state, at = START, 0
            if out:
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.field("conv_id").type), pa.array(columns[1], pa.int64()),
                     *(pa.array(c, pa.string()) for c in columns[2:])], ["conv_id", "position", "role", "text", "edit"])

    return _planned(turns).mapInArrow(walk, f"conv_id {kind.simpleString()}, position long, role string, text string, edit string")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Report:
    """Counts, edits and digest of one conversation, turn by turn."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.letters, self.digest, self.state, self.before, self.turn = bytearray(), sha256(), START, None, None
        self.spoken = False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: int) -> None:
        counts = self.counts
        if turn is not None and turn != self.turn:
            counts["gaps"] += turn - self.turn - 1 if self.turn is not None else 0
            self.turn = turn
        if fault:
            counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        self.before = role[:1]
        self._apply(edits, role, text, fault)

    def _apply(self, edits: int | None, role: str, text: str, fault: str | None) -> None:
        for letter, self.state, new in _edited(self.state, edits, role):
            self.letters += letter.encode()
            self.counts["cost"] += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter]
            if letter in "KR" and fault == TRUNCATED:
                self.counts["cost"] += CUT_SHORT
            if letter != "D":
                self.digest.update(f"{chr(10) * self.spoken}{new}:{'' if letter == 'I' else text}".encode())
                self.spoken = True

    def row(self) -> tuple:
        self._apply(None, "", "", None)
        return *self.counts.values(), self.letters.decode(), self.digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of each conversation: one row per conv_id.

    gaps (missing turn numbers), blank, duplicate and truncated (turns by first fault),
    illegal (neighbours whose roles may not follow each other), cost, audit (the edits'
    initials) and repaired_sha256 (the repaired ``role:text`` lines). ``conversations``
    (conv_id) names conversations to report on even if they have no turns: they count
    nothing and are repaired to nothing.
    """
    kind = turns.schema["conv_id"].dataType

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = _Report()
        for batch in batches:
            done = []
            names = ("conv_id", "turn", "role", "text", "fault", "edits", "left")
            for conv_id, *turn, left in zip(*(batch.column(c).to_pylist() for c in names)):
                report.add(*turn)
                if left == 1:
                    done.append((conv_id, *report.row()))
                    report = _Report()
            if done:
                columns = list(zip(*done))
                types = [batch.schema.field("conv_id").type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["conv_id", *COUNTS, "audit", "repaired_sha256"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = _planned(turns).mapInArrow(walk, f"conv_id {kind.simpleString()}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    listed = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "id")
    empty = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": sha256().hexdigest()}
    return (listed.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
            .fillna(empty))
