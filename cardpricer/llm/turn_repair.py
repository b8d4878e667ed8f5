"""Repair the structure of conversations with the fewest, cheapest edits.

A well-formed conversation may open with a system turn and then alternates between
user and assistant, the assistant last. Each row can be kept, given another role or
deleted, and empty turns can be inserted. Every edit has a cost, and the cheapest
sequence of edits wins (Viterbi): after each row, the best way to each of four
states survives.

The survivors' edits form a tree of back pointers. As soon as all of them go
through the same first edits, these are final and leave memory, so a conversation
of any length streams through as long as a decision comes. Of equally cheap ways,
the one whose edits come first in the alphabet wins (D, I, K, R). All edits that
aren't final count for that, however many; their order is carried on from row to
row, so they needn't be read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, after a system, a user and an assistant turn; and where each role leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
#: Where an inserted turn leads, its role, and from where.
INSERTED = ((USER, "user", (START, SYSTEM, ASSISTANT)), (ASSISTANT, "assistant", (USER,)))

EDITS = "conv_id long, turn long, old_role string, fault string, edit string, cost long, role string, text string"
REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,
cost long, audit string, repaired_sha256 string"""


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool

    @property
    def fault(self) -> str | None:
        """The first fault of a row: no text, an earlier copy, or no end of a sentence."""
        text = self.text.strip(WHITE)
        if not text:
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if text[-1] in ".!?" else "truncated"


class Step:
    """An edit in the tree of back pointers; ``refs`` counts the steps after it and the states it is the last step of."""

    __slots__ = ("before", "edit", "role", "cost", "turn", "fault", "refs")

    def __init__(self, before: Step | None, edit: str, role: str | None, cost: int, turn: Turn | None, fault: str | None):
        self.before, self.edit, self.role, self.cost, self.turn, self.fault, self.refs = before, edit, role, cost, turn, fault, 0
        if before is not None:
            before.refs += 1


class Way(NamedTuple):
    """A way to a state. Ways of equal cost compare by all their edits: ``rank`` is the order of
    those up to the last row, and ``tail`` has the edits since."""

    total: int
    rank: int
    tail: str
    step: Step


class Survivors:
    """The cheapest way to each state, and the tree of steps they share."""

    def __init__(self) -> None:
        self.final = Step(None, "", None, 0, None, None)
        self.ways: list[Way | None] = [None] * 4
        self.replace([Way(0, 0, "", self.final), None, None, None])

    def replace(self, ways: list[Way | None]) -> None:
        """Let new ways survive, each reached by an inserted turn if that is cheaper, and forget the old ones."""
        made = [way.step for way in ways if way]
        for state, role, sources in INSERTED:
            known = ways[state]
            offers = [(ways[k].total + COSTS[INSERT], ways[k].rank, ways[k].tail + INSERT, k) for k in sources if ways[k]]
            if offers and (known is None or min(offers)[:3] < known[:3]):
                *cost, source = min(offers)
                made.append(Step(ways[source].step, INSERT, role, COSTS[INSERT], None, None))
                ways[state] = Way(*cost, made[-1])
        for state in (START, SYSTEM):
            # Beyond this a conversation begun afresh can't win: what it may keep, the other may delete.
            if ways[state] and ways[state].total > ways[ASSISTANT].total + COSTS[DELETE]:
                ways[state] = None
        for way in filter(None, ways):
            way.step.refs += 1
        for step in reversed(made):
            if not step.refs:
                step.refs = 1
                self.release(step)
        for way in filter(None, self.ways):
            self.release(way.step)
        self.ways = ways

    def release(self, step: Step | None) -> None:
        """Take a reference away, and with the last one the step itself."""
        while step is not None:
            step.refs -= 1
            if step.refs:
                return
            step = step.before

    def add(self, turn: Turn) -> None:
        """Go on from each state by one row."""
        fault, initial = turn.fault, turn.role[:1]
        extra = TRUNCATED_COST if fault == "truncated" else 0
        offers: list[list[tuple]] = [[], [], [], []]
        for state, way in enumerate(self.ways):
            if way is None:
                continue

            def offer(after: int, edit: str, role: str | None, cost: int) -> None:
                offers[after].append((way.total + cost, way.rank, way.tail + edit, state, edit, role, cost))

            offer(state, DELETE, None, COSTS[DELETE])
            for role, after in NEXT[state].items() if fault in (None, "truncated") else ():
                if role == initial:
                    offer(after, KEEP, turn.role, extra)
                elif role in ROLES:
                    offer(after, REROLE, ROLES[role], COSTS[REROLE] + extra)
        chosen = [min(ways) if ways else None for ways in offers]
        ranks = sorted(new[1:3] for new in chosen if new)
        self.replace([new and Way(new[0], ranks.index(new[1:3]), "", Step(self.ways[new[3]].step, *new[4:], turn, fault)) for new in chosen])

    def pending(self, step: Step) -> list[Step]:
        """The steps up to this one that aren't final yet, newest first."""
        found = []
        while step is not self.final:
            found.append(step)
            step = step.before
        return found

    def settled(self) -> Iterator[Step]:
        """Take out the first steps that all survivors share."""
        steps = self.pending(self.ways[USER].step)
        while self.final.refs == 1 and steps:
            self.final = steps.pop()
            self.final.before = None
            yield self.final

    def finish(self) -> list[Step]:
        """The remaining steps of the best complete conversation."""
        best = min((self.ways[k] for k in COMPLETE if self.ways[k]), key=lambda way: way[:3])
        return self.pending(best.step)[::-1]


def repair_turns(turns: Iterable[Turn]) -> Iterator[Step]:
    """The cheapest edits in order, each as soon as it is final."""
    survivors, waited, patience = Survivors(), 0, 0
    for turn in turns:
        survivors.add(turn)
        waited += 1
        if survivors.final.refs == 1 and waited > patience:
            yield from survivors.settled()
            # A long undecided part is not walked again for every row.
            waited, patience = 0, len(survivors.pending(survivors.ways[USER].step))
    yield from survivors.finish()


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Successive rows with the same first field, without that field."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for conv_id, group in groupby(rows(), key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    found = []
    for row in rows:
        found.append(row)
        if len(found) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def arrow_schema(fields: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in fields.split(","))])


def mapper(run: Callable[[int | None, Iterator[tuple]], Iterator[tuple]], fields: str) -> Callable:
    """A function for ``mapInArrow`` that gives each conversation's rows to ``run``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((row for conv_id, rows in by_conversation(batches) for row in run(conv_id, rows)), arrow_schema(fields))

    return map_batches


def edit_rows(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    for step in repair_turns(Turn(*row) for row in rows):
        row = step.turn
        old = (None, None) if row is None else (row.turn, row.role)
        text = None if step.edit == DELETE else "" if row is None else row.text
        yield (conv_id, *old, step.fault, step.edit, step.cost, step.role, text)


def repair(turns: DataFrame) -> DataFrame:
    """The edits that turn each conversation into a well-formed one, in order; those with a ``role`` are its new turns.

    ``turns`` has conv_id, turn, role and text, and is read in the order of ``turn``, nulls
    first, equal ones by their content. Null roles and texts are empty; rows without a
    conv_id form one conversation. Other columns don't matter. A role counts by its
    first letter (s, u, a); others must be changed.

    ``edit`` is K (keep), R (new role), D (delete) or I (insert). ``fault`` is what was
    wrong with the row: blank, duplicate (an earlier row has its role and text; both
    must go) or truncated (no end of a sentence, which costs extra to keep). The rows of
    a conversation come together and in order, within one partition.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    rows = rows.select("*", (F.row_number().over(same) > 1).alias("repeated")).sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(mapper(edit_rows, EDITS), EDITS)


def report_row(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    gaps = illegal = total = 0
    audit, repaired, written = [], hashlib.sha256(), False
    last_turn = last_role = None
    for turn, old_role, fault, edit, cost, role, text in rows:
        total += cost
        audit.append(edit)
        if fault:
            faults[fault] += 1
        if edit != INSERT:
            if last_turn is not None:
                gaps += max(0, turn - last_turn - 1)
            last_turn = turn
            illegal += last_role is not None and last_role[:1] + old_role[:1] not in ("su", "ua", "au")
            last_role = old_role
        if edit != DELETE:
            repaired.update(f"{chr(10) if written else ''}{role}:{text}".encode())
            written = True
    yield (conv_id, gaps, *faults.values(), illegal, total, "".join(audit), repaired.hexdigest())


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` successive rows whose roles don't
    follow each other. The digest is the SHA-256 of ``role:text`` lines.
    """
    return edits.mapInArrow(mapper(report_row, REPORT), REPORT)
