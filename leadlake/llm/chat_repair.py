"""Repairs the order of roles in conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn is kept (K, free), given the role user or
assistant (R, costs 2) or deleted (D, 3); an empty user or assistant turn can be
inserted anywhere (I, 2). A turn without words, and one whose role and text occurred
before, must be deleted; one that ends without ``.``, ``!`` or ``?`` costs 1 more if
it stays. Among equally cheap repairs the one whose edits read first in ASCII order is taken.

The turns pass by in order, and for each state that the roles may have reached, the
best edits so far survive (Viterbi). The survivors are leaves of a tree of edits; as
soon as they share their first edits, those are given out and forgotten. So only the
undecided end of a conversation is in memory, however long it is, and equally cheap
survivors are compared over the whole of it.

All turns of a conversation pass through one task, one after the other. Turns are
ordered by ``turn`` (null first), then role and text. Null roles and texts count as
empty; a role other than system, user and assistant must be changed or deleted.
Further columns are ignored, and an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

SPACES = " \t\n\v\f\r"
ENDINGS = tuple(".!?")
ROLES = {"u": "user", "a": "assistant"}
# Role initials that may follow each state; a state is the initial of the last role, or none yet.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")

# Edits given to Spark at a time.
BATCH_ROWS = 4096
EDIT_SCHEMA = "edit string, turn long, old_role string, role string, text string, fault string"


class Edit:
    """A node of the tree of edits: one edit, the one before it and those that follow."""

    __slots__ = ("before", "place", "letter", "row", "role", "after")

    def __init__(self, before: Edit | None, letter: str, row: tuple | None, role: str | None) -> None:
        self.before, self.letter, self.row, self.role = before, letter, row, role
        self.place = before.place + 1 if before else 0
        self.after: list[Edit] = []


def reads_first(one: Edit, other: Edit) -> bool:
    """Whether the edits up to ``one`` come before those up to ``other`` in ASCII order."""
    shorter = one.place < other.place
    while one.place > other.place:
        one = one.before
    while other.place > one.place:
        other = other.before
    if one is other:
        return shorter
    while one.before is not other.before:
        one, other = one.before, other.before
    return one.letter < other.letter


class Repair:
    """The survivors of one conversation, one per state."""

    def __init__(self) -> None:
        self.root = Edit(None, "", None, None)
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self._insert(self.best, [])

    @staticmethod
    def _offer(best: dict, made: list[Edit], state: str, cost: int, before: Edit, letter: str, row, role) -> bool:
        held = best.get(state)
        if held and held[0] < cost:
            return False
        edit = Edit(before, letter, row, role)
        if held and held[0] == cost and not reads_first(edit, held[1]):
            return False
        made.append(edit)
        best[state] = cost, edit
        return True

    def _insert(self, best: dict, made: list[Edit]) -> None:
        """Adds the states that inserted turns lead to."""
        waiting = list(best)
        while waiting:
            state = waiting.pop()
            cost, edit = best[state]
            for initial in FOLLOWS[state]:
                if initial in ROLES and self._offer(
                        best, made, initial, cost + COST[INSERT], edit, INSERT, None, ROLES[initial]):
                    waiting.append(initial)
        for edit in made:
            edit.before.after.append(edit)

    def add(self, row: tuple) -> Iterator[Edit]:
        """Takes the next turn (turn, role, text, fault); returns the edits that are now certain."""
        _, role, _, fault = row
        best: dict[str, tuple[int, Edit]] = {}
        made: list[Edit] = []
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, edit) in self.best.items():
            self._offer(best, made, state, cost + COST[DELETE], edit, DELETE, row, None)
            if fault in (BLANK, DUPLICATE):
                continue
            for initial in FOLLOWS[state]:
                if role[:1] == initial:
                    self._offer(best, made, initial, cost + extra, edit, KEEP, row, role)
                elif initial in ROLES:
                    self._offer(best, made, initial, cost + COST[RELABEL] + extra, edit, RELABEL, row, ROLES[initial])
        old = [edit for _, edit in self.best.values()]
        self._insert(best, made)
        # After an assistant turn everything is possible that is so at the start or after a
        # system turn, but for a first system turn, which can be deleted instead.
        limit = best["a"][0] if "a" in best else None
        for state, more in (("", COST[DELETE]), ("s", 0)):
            if limit is not None and state in best and best[state][0] > limit + more:
                del best[state]
        self.best = best
        self._forget(old + made)
        return self._certain()

    def _forget(self, edits: list[Edit]) -> None:
        """Takes branches without a survivor out of the tree."""
        alive = {id(edit) for _, edit in self.best.values()}
        for edit in edits:
            while edit.before and not edit.after and id(edit) not in alive:
                before = edit.before
                before.after.remove(edit)
                edit.before, edit = None, before

    def _certain(self) -> Iterator[Edit]:
        while len(self.root.after) == 1 and all(edit is not self.root for _, edit in self.best.values()):
            self.root = self.root.after.pop()
            self.root.before = None
            yield self.root

    def finish(self) -> list[Edit]:
        """The remaining edits of the cheapest whole repair."""
        ends = [self.best[state] for state in FINAL if state in self.best]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and reads_first(other, edit)):
                cost, edit = other_cost, other
        left = []
        while edit is not self.root:
            left.append(edit)
            edit = edit.before
        return left[::-1]


def _fault(text: str, seen: bool) -> str | None:
    words = text.rstrip(SPACES)
    if not words:
        return BLANK
    if seen:
        return DUPLICATE
    return None if words.endswith(ENDINGS) else TRUNCATED


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads turns in order, and gives out the edits of one conversation after the other."""
    current, repair, kind = None, None, None
    ids, rows = [], []

    def note(edits) -> None:
        for edit in edits:
            turn, old_role, text, fault = edit.row or (None, None, "", None)
            ids.append(current)
            rows.append((edit.letter, turn, old_role, edit.role, text, fault))

    def flush() -> pa.RecordBatch:
        names = [field.split()[0] for field in EDIT_SCHEMA.split(", ")]
        kinds = [pa.int64() if name == "turn" else pa.string() for name in names]
        columns = [pa.array(ids, kind)] + [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        ids.clear()
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, ["conv_id", *names])

    for batch in batches:
        kind = batch.schema.field(0).type
        for conv_id, turn, role, text, seen in zip(*[column.to_pylist() for column in batch.columns]):
            if repair is None or conv_id != current:
                if repair:
                    note(repair.finish())
                current, repair = conv_id, Repair()
            note(repair.add((turn, role, text, _fault(text, seen))))
            if len(rows) >= BATCH_ROWS:
                yield flush()
    if repair:
        note(repair.finish())
    if rows:
        yield flush()


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    One row per edit: ``edit`` is its letter; ``role`` is the role after it (null:
    deleted), ``old_role`` the one before (null: inserted). The edits of a conversation
    follow each other in order within a partition.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    # Both sorts use the one shuffle by conversation.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_repair, f"conv_id {kind}, {EDIT_SCHEMA}")


class Summary:
    """Counts, cost and digest of the edits of one conversation, taken one by one."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.turns = self.illegal = self.cost = 0
        self.first = self.last = self.old_role = None
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.lines = 0

    def add(self, letter: str, turn: int | None, old_role: str | None, role: str | None, text: str,
            fault: str | None) -> None:
        self.audit.append(letter)
        self.cost += COST[letter]
        if letter != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            if self.old_role is not None and self.old_role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.old_role = old_role
        if role is not None:
            self.cost += TRUNCATED_COST if fault == TRUNCATED else 0
            self.text.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


SUMMARY_SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string")


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, summary = None, None
    names = ["conv_id"] + [field.split()[0] for field in SUMMARY_SCHEMA.split(", ")]

    def flush(kind: pa.DataType, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:])], names)

    kind = None
    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for conv_id, *edit in zip(*[column.to_pylist() for column in batch.columns]):
            if summary is None or conv_id != current:
                if summary:
                    done.append((current, *summary.row()))
                current, summary = conv_id, Summary()
            summary.add(*edit)
        if done:
            yield flush(kind, done)
    if summary:
        yield flush(kind, [(current, *summary.row())])


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which must come straight from ``repair_turns``.

    ``gaps`` counts turn numbers that are missing between the first and the last one,
    ``illegal`` neighbouring turns whose roles could not follow each other before the
    repair, ``blank``, ``duplicate`` and ``truncated`` the turns with that fault. ``audit``
    holds the letters of all edits, ``repaired_sha256`` the digest of the repaired
    conversation with one line ``role:text`` per turn.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(_summarize, f"conv_id {kind}, {SUMMARY_SCHEMA}")
