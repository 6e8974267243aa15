"""Repair the turn structure of conversations with the fewest edits.

A sound conversation has an optional system turn, then user and assistant in
turn, ending with the assistant. The cheapest edits are found with the Viterbi
algorithm over the role of the last turn kept. Its survivors share a tree of
edits, in which every edit counts who still builds on it. Once all survivors
descend from one edit, everything up to it is final and leaves the tree, so a
conversation of any length needs memory for its undecided end only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.common import batch_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may come after a turn; "" before the first
ROWS = 1024  # of a batch that leaves a task

EDITS = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()),
                   ("fault", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64())])


class Turn(NamedTuple):
    """A turn as it was received; ``fault`` is blank, duplicate, truncated or None."""
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """One edit of a survivor's way. ``users`` counts the edits and survivors that build on it."""

    __slots__ = "before", "depth", "kind", "source", "role", "cost", "users", "after"

    def __init__(self, before: Edit | None, kind: str = "", source: Turn | None = None, role: str | None = None, cost: int = 0):
        self.before, self.kind, self.source, self.role, self.cost = before, kind, source, role, cost
        self.depth = before.depth + 1 if before else 0
        self.users, self.after = 0, []

    def hold(self) -> None:
        """Enter the tree, or count one more survivor."""
        if not self.users and self.before:
            self.before.hold()
            self.before.after.append(self)
        self.users += 1

    def release(self) -> None:
        edit = self
        edit.users -= 1
        while not edit.users and edit.before:
            edit.before.after.remove(edit)
            edit = edit.before
            edit.users -= 1


def comes_first(a: Edit, b: Edit) -> bool:
    """True if the letters of ``a``'s way are less than those of ``b``'s; only the ends that differ are read."""
    left, right = [], []
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.before
        else:
            right.append(b.kind)
            b = b.before
    return left[::-1] < right[::-1]


def offer(survivors: dict[str, tuple[int, Edit]], last: str, total: int, edit: Edit) -> None:
    """Let ``edit`` be the way to ``last`` if it is cheaper than the one known, or as cheap and first in order."""
    known = survivors.get(last)
    if known is None or total < known[0] or total == known[0] and comes_first(edit, known[1]):
        survivors[last] = total, edit


def extend(survivors: dict[str, tuple[int, Edit]], turn: Turn | None) -> dict[str, tuple[int, Edit]]:
    """Survivors after ``turn`` (none: before the first), with the insertions that may follow it."""
    found: dict[str, tuple[int, Edit]] = {} if turn else dict(survivors)
    for last, (total, way) in survivors.items() if turn else ():
        offer(found, last, total + DELETE_COST, Edit(way, DELETE, turn, None, DELETE_COST))
        if turn.fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED_COST if turn.fault else 0
        for initial in FOLLOWS[last]:
            if turn.role[:1] == initial:
                offer(found, initial, total + extra, Edit(way, KEEP, turn, turn.role, extra))
            if initial in NAMES:
                offer(found, initial, total + REROLE_COST + extra, Edit(way, REROLE, turn, NAMES[initial], REROLE_COST + extra))
    for last in "", "s", "u", "a":
        if last in found:
            total, way = found[last]
            initial = FOLLOWS[last][-1]
            offer(found, initial, total + INSERT_COST, Edit(way, INSERT, None, NAMES[initial], INSERT_COST))
    # After an assistant's turn, all can follow that follows the system's, and at worst one more deletion replaces a system turn.
    for last, gain in ("s", 0), ("", DELETE_COST):
        if last in found and found[last][0] > found["a"][0] + gain:
            del found[last]
    return found


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order; among equally cheap ones, those whose letters come first."""
    root = Edit(None)
    survivors = extend({"": (0, root)}, None)
    for _, way in survivors.values():
        way.hold()
    for turn in turns:
        found = extend(survivors, turn)
        for _, way in found.values():
            way.hold()
        for _, way in survivors.values():
            way.release()
        survivors = found
        while root.users == 1 and root.after:
            root = root.after[0]
            root.before = None
            yield root
    total, way = survivors["a"]
    if "" in survivors:
        empty_total, empty = survivors[""]
        if empty_total < total or empty_total == total and comes_first(empty, way):
            way = empty
    rest = []
    while way is not root:
        rest.append(way)
        way = way.before
    yield from reversed(rest)


def edit_row(conv_id: int | None, edit: Edit) -> tuple:
    """``edit`` as a row of :func:`repair_conversations`."""
    old = edit.source or Turn(None, None, "", None)
    return (conv_id, edit.kind, old.turn, old.role, old.fault, edit.role, None if edit.role is None else old.text, edit.cost)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS)):
        yield batch_of(some, schema)


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` of ``turns``, each conversation in order within one partition."""
    mark = r"[.!?][\x20\x09-\x0D]*\z"
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(mark), "truncated"))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").withColumn("again", again).withColumn("fault", fault).drop("again")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation of :func:`with_faults` with the rows of its edits."""
    received = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(received, itemgetter(0)):
        yield conv_id, (edit_row(conv_id, edit) for edit in repair(Turn(*row[1:]) for row in own))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (``conv_id, turn, role, text``), in order.

    Turns go by number, nulls first, then by role and text. A turn's first fault counts: ``blank``, ``duplicate`` (role
    and text as in an earlier turn) or ``truncated`` (no closing mark at the end).
    One row an edit: ``edit`` is K (keep), R (give another role), D (delete) or I (insert an
    empty turn); ``turn, old_role, fault`` describe the turn received and ``role, text`` the repaired
    one, null where there is none. Null roles and texts count as empty, and null ids are one conversation. The
    rows of a conversation stay together and in order within a partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((row for _, edits in repaired(batches) for row in edits), EDITS)

    return with_faults(turns).mapInArrow(run, "conv_id long, edit string, turn long, old_role string, fault string, role string, text string, cost long")


REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def summarize(conv_id: int | None, edits: Iterable[tuple]) -> tuple:
    """One row of :func:`repair_report` from the edits of a conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = newest = previous = None
    numbers = illegal = cost = 0
    letters, digest, between = [], hashlib.sha256(), ""
    for _, edit, turn, old_role, fault, role, text, price in edits:
        letters.append(edit)
        cost += price
        if edit != INSERT:
            faults.update({fault: faults[fault] + 1} if fault else {})
            illegal += previous is not None and previous[:1] + old_role[:1] not in ("su", "ua", "au")
            previous = old_role
            if turn is not None and turn != newest:
                first, newest, numbers = turn if first is None else first, turn, numbers + 1
        if role is not None:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    gaps = newest - first + 1 - numbers if numbers else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that repair it, and a hash of the result.

    ``turns`` is as in :func:`repair_conversations`; ``conversations`` lists every ``conv_id`` to report, also those
    without turns. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other, ``audit`` holds the
    edits' letters, and ``repaired_sha256`` hashes the repaired ``role:text`` lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((summarize(conv_id, edits) for conv_id, edits in repaired(batches)), REPORT)

    found = with_faults(turns).mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                                   "illegal long, cost long, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in REPORT.names[1:7]]
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
