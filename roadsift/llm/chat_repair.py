"""Repair of conversations: the cheapest edits that leave an optional system turn, then pairs of a
user's turn and an answer.

Turns are read once, in order. For each way in which the repaired turns may end so far (nothing, a
system turn, a user's, an answer) the cheapest edits are kept as a string of their initials. The
strings are linked nodes that share what they have in common. Each node knows its ancestors at all
powers of two and a rolling hash of its string, so where two strings of one cost first differ is found
in logarithmic time. The letters there decide, once the shared part is confirmed node by node.

Edits that all strings have in common are final. They leave memory now and then, so a task can go
through a conversation of any length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .chats import in_batches, in_turn_order, rows_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
START, SYSTEM, USER, ANSWER = range(4)
_SETTLE_EVERY = 512
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """A string of edits: the last one and, in ``above``, the strings 1, 2, 4, ... edits shorter."""

    __slots__ = ("above", "depth", "hash", "letter")

    def __init__(self, shorter: Edits | None = None, letter: str = "") -> None:
        self.letter = letter
        self.depth = shorter.depth + 1 if shorter else 0
        self.hash = (shorter.hash * _BASE + ord(letter)) % _PRIME if shorter else 0
        above = []
        while shorter:
            above.append(shorter)
            k = len(above) - 1
            shorter = shorter.above[k] if k < len(shorter.above) else None
        self.above = tuple(above)

    def first(self, depth: int) -> Edits:
        """The first ``depth`` edits."""
        node = self
        while node.depth > depth:
            node = node.above[min((node.depth - depth).bit_length(), len(node.above)) - 1]
        return node

    def before(self, other: Edits) -> bool:
        """Whether this string comes before ``other`` in ASCII order."""
        size = min(self.depth, other.depth)
        a, b, letters = self.first(size), other.first(size), ("", "")
        if a.hash != b.hash:
            for k in reversed(range(max(len(a.above), len(b.above)))):
                if k < len(a.above) and k < len(b.above) and a.above[k].hash != b.above[k].hash:
                    a, b = a.above[k], b.above[k]
            letters, a, b = (a.letter, b.letter), a.above[0], b.above[0]
        while a is not b:  # equal hashes promise equal strings, only shared nodes prove them
            if a.letter != b.letter:
                letters = a.letter, b.letter
            a, b = a.above[0], b.above[0]
        return letters[0] < letters[1] if letters[0] else self.depth < other.depth


class Repair:
    """The cheapest edits of one conversation while its turns are read."""

    def __init__(self) -> None:
        self.root = Edits()
        self.best: list[tuple[int, Edits] | None] = [(0, self.root), None, None, None]
        self.rows: deque[tuple] = deque()
        self.end = START

    def _offer(self, best: list, end: int, cost: int, edits: Edits, letter: str) -> None:
        held = best[end]
        if held is None or cost <= held[0]:
            edits = Edits(edits, letter)
            if held is None or cost < held[0] or edits.before(held[1]):
                best[end] = cost, edits

    def _insert(self) -> None:
        for end, then in ((START, USER), (SYSTEM, USER), (ANSWER, USER), (USER, ANSWER)):
            if self.best[end]:
                cost, edits = self.best[end]
                self._offer(self.best, then, cost + COSTS[INSERT], edits, INSERT)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Read the next turn; gives the edits that are final by now, as ``finish`` does."""
        self.rows.append((turn, role, text, fault))
        self._insert()
        best: list[tuple[int, Edits] | None] = [None] * 4
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for end, held in enumerate(self.best):
            if not held:
                continue
            cost, edits = held
            self._offer(best, end, cost + COSTS[DELETE], edits, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            if end == START and role[:1] == "s":
                self._offer(best, SYSTEM, cost + extra, edits, KEEP)
            then, initial = (ANSWER, "a") if end == USER else (USER, "u")
            edit = KEEP if role[:1] == initial else REROLE
            self._offer(best, then, cost + extra + COSTS[edit], edits, edit)
        self.best = best
        if len(self.rows) % _SETTLE_EVERY == 0:
            yield from self._settle([held[1] for held in best if held])

    def finish(self) -> Iterator[tuple]:
        """The remaining edits: turn, old role, fault, edit, role and text of each."""
        self._insert()
        ends = [held for held in (self.best[START], self.best[ANSWER]) if held]
        chosen = ends[0]
        for cost, edits in ends[1:]:
            if cost < chosen[0] or cost == chosen[0] and edits.before(chosen[1]):
                chosen = cost, edits
        yield from self._settle([chosen[1]])

    def _settle(self, strings: list[Edits]) -> Iterator[tuple]:
        """Give the edits that all strings share, and let go of them."""
        shared, paths = self.root, []
        for node in strings:
            path = []
            while node is not self.root:
                path.append(node)
                node = node.above[0]
            paths.append(reversed(path))
        for nodes in zip(*paths, strict=False):
            if any(node is not nodes[0] for node in nodes):
                break
            shared = nodes[0]
            yield self._made(shared.letter)
        shared.above = ()
        self.root = shared

    def _made(self, edit: str) -> tuple:
        turn, old, text, fault = (None, None, "", None) if edit == INSERT else self.rows.popleft()
        if edit == DELETE:
            return turn, old, fault, edit, None, text
        if edit == KEEP and old[:1] == "s":
            self.end, role = SYSTEM, old
        else:
            self.end = ANSWER if self.end == USER else USER
            role = old if edit == KEEP else "assistant" if self.end == ANSWER else "user"
        return turn, old, fault, edit, role, text


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``again``, whether an earlier turn says the same, and ``fault``, the turn's first fault.

    That is ``blank``, ``duplicate``, ``truncated`` or null. Equal turns meet by conversation, role and
    text, so a long conversation is spread over tasks.
    """
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    text = F.col("text")
    return turns.withColumn("again", F.row_number().over(alike) > 1).withColumn("fault", F.when(
        ~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("again"), DUPLICATE).when(
        ~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED))


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order, one row for each.

    Columns: ``conv_id``; ``turn``, ``old_role`` and ``fault`` of the turn (null for an inserted one);
    ``edit`` (K keep, R change the role, D delete, I insert); ``role`` (null if deleted) and ``text``.
    The rows that are not deleted are the repaired conversation. Blank and repeated turns are always
    deleted. Of equally cheap edits those with the least initials win.

    Turns go by number, nulls first, those of one number by role and text. A null role or text counts as
    empty. ``conversations`` may list ids in its first column; one without turns gives a row
    with a null ``edit``. Other columns are left out.
    """
    def empty_if_null(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`"), F.lit(""))

    rows = with_faults(turns.select(
        F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
        empty_if_null(role_col).alias("role"), empty_if_null(text_col).alias("text"))).withColumn(
        "said", F.lit(True))
    if conversations is not None:
        listed = conversations.select(F.col(f"`{conversations.columns[0]}`").alias("conv_id"))
        rows = rows.unionByName(listed.distinct().withColumn("said", F.lit(False)),
                                allowMissingColumns=True)
    kind = rows.schema["conv_id"].dataType

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits(first: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("conv_id", first.schema.field(0).type), ("turn", pa.int64()), *(
                (n, pa.string()) for n in ("old_role", "fault", "edit", "role", "text"))])
            return in_batches(made(first), schema)

        def made(first: pa.RecordBatch) -> Iterator[tuple]:
            def all_rows() -> Iterator[tuple]:
                yield from rows_of([first])
                yield from rows_of(batches)

            for conv, group in groupby(all_rows(), itemgetter(0)):
                repair = None
                for _, turn, role, text, _, fault, said in group:
                    if said:
                        repair = repair or Repair()
                        for edit in repair.add(turn, role, text, fault):
                            yield conv, *edit
                for edit in repair.finish() if repair else [(None,) * 6]:
                    yield conv, *edit

        for first in batches:
            yield from edits(first)

    return in_turn_order(rows, "conv_id", "turn", "role", "text", "again").mapInArrow(
        repaired, f"conv_id {kind.simpleString()}, turn long, old_role string, fault string, "
        "edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation, the edits' cost and initials, and the repaired text's hash.

    Takes what ``repair_turns`` takes, with its standard column names. ``gaps`` counts the missing
    numbers between the first and last turn; ``illegal`` counts neighbours whose roles do not follow each
    other; the hash is that of the lines ``role:text`` of the repaired conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), *(
        (n, pa.int64()) for n in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv, edits in groupby(rows_of(batches), itemgetter(0)):
                faults = dict.fromkeys((None, BLANK, DUPLICATE, TRUNCATED), 0)
                lines, audit, before = hashlib.sha256(), [], None
                illegal = cost = numbers = joined = 0
                lowest = highest = None
                for _, turn, old, fault, edit, role, text in edits:
                    if edit is None:
                        continue
                    audit.append(edit)
                    cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                    if edit != INSERT:
                        faults[fault] += 1
                        illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                        before = old[:1]
                    if turn is not None and turn != highest:  # turns come in order
                        lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
                    if edit != DELETE:
                        lines.update(f"{'\n' if joined else ''}{role}:{text}".encode())
                        joined = 1
                gaps = highest - lowest + 1 - numbers if numbers else 0
                yield (conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost,
                       "".join(audit), lines.hexdigest())

        return in_batches(conversations(), schema)

    # Arrow functions keep the order of rows, which is by conversation and edit.
    return repair_turns(turns, conversations).mapInArrow(
        reported, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string")
