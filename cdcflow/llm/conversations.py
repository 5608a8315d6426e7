"""Repair the turn structure of conversations: an optional system turn, then user and assistant in alternation.

A turn is faulty if it is blank, if the conversation holds the same role and text earlier, or if its text breaks
off without a full stop, question or exclamation mark; the first of these counts. Edits bring the turns into order:

    K  keep a turn                          0
    R  keep its text, change its role       3
    D  delete it                            4   (blank and repeated turns must go)
    I  insert an empty turn                 3

Every turn that stays although it breaks off adds 3. The cheapest edits win; of several, those whose letters, the
audit, come first in the alphabet.

1. Costs to the end are computed backwards for each place between two turns and each state of the alternation.
2. Edits on a cheapest way are ranked by the first letter that follows from them, then by the first two, four, eight
   letters and so on, each time from the ranks and pointers of half the length. The ranks select where the least way
   starts, the doubled pointers give its edit at any place.

Turns are ordered by `turn` (nulls first), role and a digest of the text. Each conversation is read once in this order,
first an outline of one byte a turn, then the texts; so long ones need no more memory than their outline and costs. Null
texts count as blank, a null role as none; turns of a role that doesn't start with s, u or a can't stay as they are. A
null conv_id is a conversation of its own. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from cdcflow.llm.expressions import SPACE

#: States of the alternation: nothing yet, or a system, user or assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The state after a turn that may take either role, from each state; and after a turn that keeps its role.
PUT = (USER, USER, ASSISTANT, USER)
KEEP = {(NOTHING, SYSTEM): SYSTEM, (NOTHING, USER): USER, (SYSTEM, USER): USER, (USER, ASSISTANT): ASSISTANT, (ASSISTANT, USER): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: In alphabetical order.
LETTERS = "DIKR"
COST = {"D": 4, "I": 3, "K": 0, "R": 3}
BREAKS_OFF = 3
FAULTS = (None, "blank", "duplicate", "truncated")
#: Turns whose edits are ranked together.
STRETCH = 4096
_NEVER = 1 << 40


def _with_inserts(costs: list[int]) -> list[int]:
    nothing, system, user, assistant = costs
    user = min(user, COST["I"] + assistant)
    assistant = min(assistant, COST["I"] + user)
    return [min(nothing, COST["I"] + user), min(system, COST["I"] + user), user, assistant]


def costs_to_end(outline: bytes) -> np.ndarray:
    """Least cost of all edits from each place between turns on, by state. outline: role + 4 * fault of each turn."""
    now = _with_inserts([0, _NEVER, _NEVER, 0])
    found = array("q", reversed(now))
    for code in reversed(outline):
        role, fault = code % 4, FAULTS[code // 4]
        then, now = now, [COST["D"] + c for c in now]
        if fault in (None, "truncated"):
            more = BREAKS_OFF if fault else 0
            now = [min(c, COST["R"] + more + then[PUT[s]]) for s, c in enumerate(now)]
            for s in range(4):
                if (s, role) in KEEP:
                    now[s] = min(now[s], more + then[KEEP[s, role]])
        now = _with_inserts(now)
        found.extend(reversed(now))
    return np.frombuffer(found, np.int64)[::-1].reshape(-1, 4)


_KEPT = np.array([[KEEP.get((s, r), -1) for r in range(4)] for s in range(4)])


def _cheapest(outline: np.ndarray, costs: np.ndarray, ends: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node that each edit on a cheapest way leaves, its letter and the node it leads to; node = 4 * place + state."""
    n = len(outline)
    state = np.tile(np.arange(4), (n, 1))
    then, more = costs[1:], np.where(outline // 4 == 3, BREAKS_OFF, 0)[:, None]
    stays = np.isin(outline // 4, (0, 3))[:, None]
    kept = _KEPT[state, (outline % 4)[:, None]]
    put = np.array(PUT)
    places = np.arange(n)[:, None] * 4
    edits = [
        (0, then + COST["D"], places + 4 + state),
        (2, np.where(stays & (kept >= 0), np.take_along_axis(then, np.maximum(kept, 0), 1) + more, _NEVER * 2), places + 4 + kept),
        (3, np.where(stays, then[:, put] + more + COST["R"], _NEVER * 2), places + 4 + put),
    ]
    last = n + ends  # an insert may follow the last turn of the conversation; elsewhere it belongs to the next stretch
    inserts = (1, costs[:last][:, put] + COST["I"], np.arange(last)[:, None] * 4 + put)
    found = []
    for letter, cost, to in (*edits, inserts):
        at = np.flatnonzero((cost == costs[: len(cost)]).ravel())
        found.append((at, np.full(len(at), letter), np.broadcast_to(to, cost.shape).ravel()[at]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _least_way(outline: np.ndarray, costs: np.ndarray, state: int, ends: bool) -> tuple[str, int]:
    """Letters of the least cheapest way from a state over the turns, and the state it ends in."""
    start, letter, to = _cheapest(outline, costs, ends)
    order = np.lexsort((letter, start))
    start, letter, to = start[order], letter[order], to[order]
    none, nodes = len(start), 4 * len(costs)
    # Edits of one node differ in their letters, so the first of them leads all that follow from there.
    first = np.full(nodes, none)
    first[start[::-1]] = np.arange(none)[::-1]
    follows = np.append(first[to], none)
    ranks, pointers, length = np.append(letter + 1, 0), [follows], 1
    while (pointers[-1] != none).any():
        ranks = np.unique(ranks * (none + 5) + ranks[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
        length *= 2
    leaving = np.flatnonzero(start == state)
    if not len(leaving):
        return "", state
    way = np.full(length, leaving[np.argmin(ranks[leaving])])
    places = np.arange(length)
    for k, pointer in enumerate(pointers[:-1]):
        way = np.where(places >> k & 1, pointer[way], way)
    way = way[way != none]
    return "".join(LETTERS[i] for i in letter[way].tolist()), int(to[way[-1]]) % 4


def least_audit(outline: bytes) -> str:
    """The letters of the cheapest edits of a conversation, the first in the alphabet of all that cost the same."""
    costs, codes, state, found = costs_to_end(outline), np.frombuffer(outline, np.uint8), NOTHING, []
    for at in range(0, max(1, len(codes)), STRETCH):
        part = codes[at : at + STRETCH]
        letters, state = _least_way(part, costs[at : at + len(part) + 1], state, at + STRETCH >= len(codes))
        found.append(letters)
    return "".join(found)


class _Editor:
    """Applies an audit to the turns of a conversation, one after the other."""

    def __init__(self, conversation, outline: bytes) -> None:
        self.conversation, self.outline, self.audit = conversation, outline, least_audit(outline)
        self.at, self.turns, self.state, self.place = 0, 0, NOTHING, 0

    def _row(self, edit: str, fault=None, turn=None, was=None, role=None, text=None) -> tuple:
        self.at, self.place = self.at + 1, self.place + 1
        return self.conversation, self.place, edit, fault, turn, was, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.state = PUT[self.state]
            yield self._row("I", role=ROLES[self.state], text="")

    def edited(self, turn: int | None, role: str | None, text: str | None) -> Iterator[tuple]:
        yield from self.inserted()
        edit, code, now = self.audit[self.at], self.outline[self.turns], role
        self.turns += 1
        if edit == "K":
            self.state = KEEP[self.state, code % 4]
        elif edit == "R":
            self.state = PUT[self.state]
            now = ROLES[self.state]
        yield self._row(edit, FAULTS[code // 4], turn, role, now, text)


_TURNS = {"place": pa.int64(), "edit": pa.string(), "fault": pa.string(), "turn": pa.int64(), "role_before": pa.string(), "role": pa.string(), "text": pa.string()}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    editor, outline, current = None, bytearray(), None
    for batch in batches:
        out = []
        for conversation, full, code, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "full", "code", "turn", "role", "text")), strict=True):
            if not full:
                if editor:
                    out += editor.inserted()
                    editor = None
                current = conversation
                outline.append(code)
                continue
            if editor is None:
                editor, outline = _Editor(current, bytes(outline)), bytearray()
            out += editor.edited(turn, role, text)
        yield _batch(out, {"conv_id": batch.schema.field("conv_id").type, **_TURNS})
    if editor:
        yield _batch(list(editor.inserted()), {"conv_id": batch.schema.field("conv_id").type, **_TURNS})


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def repaired(turns: DataFrame) -> DataFrame:
    """All turns of `conv_id, turn, role, text` with their edits, and the inserted ones.

    Returns `conv_id`, `place` (from 1, in the order of the edits), `edit`, `fault`, `turn`, `role_before`, `role`
    and `text`. Without the rows of edit D these are the repaired conversations. The rows of a conversation come
    in order and in one partition.
    """
    rows = turns.select(turns["conv_id"], turns["turn"].cast("long").alias("turn"), turns["role"].alias("role"), turns["text"].alias("text"))
    full_text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    rows = rows.withColumn("digest", F.md5(F.concat(F.coalesce(F.length("role"), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))))
    again = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(again))
    role = sum((F.when(F.left("role", F.lit(1)) == initial, state).otherwise(0) for initial, state in INITIALS.items()), F.lit(0))
    fault = F.when(full_text == "", 1).when(F.col("again") > 1, 2).when(~F.right(full_text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    rows = rows.withColumn("code", role + fault * 4).withColumn("full", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.select("conv_id", "full", "code", "turn", "role", "digest", "again", F.when(F.col("full"), F.col("text")).alias("text"))
    ordered = rows.sortWithinPartitions("conv_id", "full", F.asc_nulls_first("turn"), "role", "digest", "again").drop("digest", "again")
    schema = StructType([turns.schema["conv_id"], *(StructField(c, LongType() if t == pa.int64() else StringType()) for c, t in _TURNS.items())])
    return ordered.mapInArrow(_repair, schema)


_SUMMARY = {c: pa.int64() for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string(), "repaired_sha256": pa.string()}


class _Summary:
    def __init__(self, conversation) -> None:
        self.conversation, self.counts, self.illegal, self.cost = conversation, dict.fromkeys(FAULTS, 0), 0, 0
        self.least = self.most = self.last = None
        self.turns, self.audit, self.digest, self.between = 0, [], hashlib.sha256(), b""

    def add(self, edit: str, fault: str | None, turn: int | None, was: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit]
        if edit != "I":
            self.counts[fault] += 1
            self.cost += BREAKS_OFF * (fault == "truncated" and edit != "D")
            if turn is not None and turn != self.most:  # in rising order
                self.least, self.most, self.turns = turn if self.least is None else self.least, turn, self.turns + 1
            initial = (was or "")[:1]
            self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
            self.last = initial
        if edit != "D":
            self.digest.update(self.between + f"{role or ''}:{text or ''}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = self.most - self.least + 1 - self.turns if self.turns else 0
        faults = (self.counts[f] for f in FAULTS[1:])
        return self.conversation, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        out = []
        for conversation, place, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 1:
                out += [now.row()] if now else []
                now = _Summary(conversation)
            now.add(*row)
        yield _batch(out, {"conv_id": batch.schema.field("conv_id").type, **_SUMMARY})
    if now:
        yield _batch([now.row()], {"conv_id": batch.schema.field("conv_id").type, **_SUMMARY})


def summaries(repairs: DataFrame) -> DataFrame:
    """One row per conversation of what `repaired` returned, straight from it, as its order counts.

    `gaps`: turn numbers missing between the first and the last; `blank`, `duplicate`, `truncated`: turns with that
    fault; `illegal`: neighbours whose roles don't alternate, before the repair; `cost` and `audit` of the edits;
    `repaired_sha256` of the lines `role:text` of the repaired turns.
    """
    schema = StructType([repairs.schema["conv_id"], *(StructField(c, LongType() if t == pa.int64() else StringType()) for c, t in _SUMMARY.items())])
    return repairs.mapInArrow(_summarise, schema)
