"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is an optional system turn and then user and assistant turns by turns,
ending with the assistant.  Its roles are a string of a simple grammar, and a repair aligns
the turns with such a string: edit distance with a cost for each edit, over every length the
string can have.  All lengths share one table, because their strings end alike, and only
cells within reach of the cheapest repair known so far are filled.  Among equally cheap
lengths the least audit (the letters of the edits) decides.

Three sound turns in a row are kept by every cheapest repair: moving them all out of step
costs more than stepping in and out of phase around them.  So a conversation is repaired piece
by piece while it streams by, and memory holds a piece, not a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"
OTHER = {"u": "a", "a": "u"}
PINNED = 3  # sound turns in a row that every cheapest repair keeps


@dataclass(slots=True)
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated

    @property
    def doomed(self) -> bool:
        return self.fault in ("blank", "duplicate")

    def kept_as(self, initial: str) -> int:
        """Cost of keeping the turn under a role with this initial."""
        return TRUNCATED_COST * (self.fault == "truncated") + REROLE_COST * (self.role[:1] != initial)


@dataclass(slots=True)
class Edit:
    edit: str
    turn: int | None
    fault: str | None
    role: str
    text: str


def _table(turns: list[Turn], last: str, limit: int) -> list[dict[int, int]]:
    """``table[i][r]``: least cost to align the turns from ``i`` on with the last ``r`` roles of an
    alternating string that ends with ``last``.  Cells that need more insertions or deletions
    than ``limit`` pays for are left out."""
    after: dict[int, int] = {}
    table = []
    for left in range(len(turns) + 1):
        turn, row = turns[-left] if left else None, {}
        for r in range(max(0, left - limit // DELETE_COST), left + limit // INSERT_COST + 1):
            costs = [] if left or r else [0]
            if r - 1 in row:
                costs.append(row[r - 1] + INSERT_COST)
            if turn and r in after:
                costs.append(after[r] + DELETE_COST)
            if turn and not turn.doomed and r - 1 in after:
                costs.append(after[r - 1] + turn.kept_as(last if r % 2 else OTHER[last]))
            if costs and min(costs) <= limit:
                row[r] = min(costs)
        table.append(row)
        after = row
    return table[::-1]


def _audit(turns: list[Turn], table: list[dict[int, int]], last: str, i: int, r: int) -> str:
    """First by letters of the cheapest ways to align the turns from ``i`` on with ``r`` roles."""
    out = []
    while i < len(turns) or r:
        cost = table[i][r]
        if i < len(turns) and table[i + 1].get(r, cost) + DELETE_COST == cost:
            out.append(DELETE)
            i += 1
        elif table[i].get(r - 1, cost) + INSERT_COST == cost:
            out.append(INSERT)
            r -= 1
        else:
            out.append(KEEP if turns[i].role[:1] == (last if r % 2 else OTHER[last]) else REROLE)
            i, r = i + 1, r - 1
    return "".join(out)


def cheapest(turns: list[Turn], first: str, last: str, opening: bool) -> tuple[int, str]:
    """Cost and audit of the cheapest repair that makes the roles alternate from ``first`` to ``last``.

    With ``opening``, nothing came before, and a system turn may come first."""
    role, limit = first, 0
    for turn in turns:  # any repair will do to begin with: no insertion but the last
        limit += DELETE_COST if turn.doomed else turn.kept_as(role)
        role = role if turn.doomed else OTHER[role]
    limit += INSERT_COST * (role == last)

    table, odd = _table(turns, last, limit), first == last
    found = [(cost, 0, r, "") for r, cost in table[0].items() if r % 2 == odd]
    for i, turn in enumerate(turns if opening else []):
        if turn.role[:1] == "s" and not turn.doomed:
            before = DELETE_COST * i + turn.kept_as("s")
            found += [(before + cost, i + 1, r, DELETE * i + KEEP) for r, cost in table[i + 1].items() if r and r % 2 == odd]
    least = min(cost for cost, *_ in found)
    return least, min(head + _audit(turns, table, last, i, r) for cost, i, r, head in found if cost == least)


@dataclass(slots=True)
class Conversation:
    """Repairs one conversation whose turns are added in order."""

    cost: int = 0
    expected: str = "u"
    opening: bool = True
    run: int = 0  # sound turns in a row so far
    pending: list[Turn] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)

    def _fault(self, role: str, text: str) -> str | None:
        known = len(self.seen)
        self.seen.add(hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest())
        words = text.rstrip(BLANKS)
        if not words:
            return "blank"
        if len(self.seen) == known:
            return "duplicate"
        return None if words[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> tuple[str | None, list[Edit]]:
        """The turn's fault, and the edits that are certain by now."""
        new = Turn(turn, role, text, self._fault(role, text))
        initial = role[:1]
        if new.fault or initial not in OTHER:
            self.run = 0
        else:
            before = self.pending[-1].role[:1] if self.pending else OTHER[self.expected]
            self.run = self.run + 1 if self.run and before != initial else 1
        self.pending.append(new)
        return new.fault, self._settle(initial) if self.run >= PINNED else []

    def finish(self) -> list[Edit]:
        return self._settle("a")

    def _settle(self, last: str) -> list[Edit]:
        cost, audit = cheapest(self.pending, self.expected, last, self.opening)
        self.cost += cost
        turns, out, role = iter(self.pending), [], self.expected
        for edit in audit:
            turn = Turn(None, ROLES[role], "", None) if edit == INSERT else next(turns)
            out.append(Edit(edit, turn.turn, turn.fault, ROLES[role] if edit == REROLE else turn.role, turn.text))
            if edit != DELETE and (edit != KEEP or turn.role[:1] == role):
                role = OTHER[role]
        self.opening = self.opening and not audit.strip(DELETE)
        self.pending, self.expected = [], OTHER[last]
        return out


def _streamed(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, new: Callable, schema: str, ids: DataFrame | None = None) -> DataFrame:
    """Passes each conversation's turns in order to an object that ``new`` makes for it.

    A partition holds whole conversations, sorted, and is read as a stream.  ``add`` and
    ``finish`` of the object give rows of ``schema``, which follow the conversation's id."""
    kind = turns.schema[conv_id].dataType.simpleString()
    rows = turns.select(
        F.col(conv_id).alias("id"), F.lit(True).alias("real"), F.col(turn).cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("role", role), ("text", text))],
    )
    if ids is not None:
        rows = rows.union(ids.select(F.col(conv_id), F.lit(False), F.lit(None).cast("long"), F.lit(""), F.lit("")))
    rows = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")
    wanted = turns.sparkSession.createDataFrame([], f"id {kind}, {schema}").schema
    target = to_arrow_schema(wanted)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, out, size = None, None, [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), target)], schema=target)
        for batch in batches:
            for key, real, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or key != current:
                    if held is not None:
                        out += [(current, *row) for row in held.finish()]
                    current, held = key, new()
                if real:
                    out += [(current, *row) for row in held.add(*values)]
                    size += len(values[-1])
                if len(out) > 10_000 or out and size > 1 << 22:
                    yield pack()
                    out, size = [], 0
        if held is not None:
            out += [(current, *row) for row in held.finish()]
        if out:
            yield pack()

    return rows.mapInArrow(passed, wanted)


class _Turns:
    """Rows of `repair_turns`."""

    def __init__(self):
        self.conversation, self.step = Conversation(), 0

    def _rows(self, edits: list[Edit]) -> list[tuple]:
        self.step += len(edits)
        return [(self.step - len(edits) + i, e.edit, e.turn, e.fault, e.role, e.text) for i, e in enumerate(edits)]

    def add(self, turn, role, text):
        return self._rows(self.conversation.add(turn, role, text)[1])

    def finish(self):
        return self._rows(self.conversation.finish())


class _Audit:
    """The row of `audit_conversations`."""

    def __init__(self):
        self.conversation, self.faults = Conversation(), {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.distinct = 0
        self.letters, self.hash, self.empty = [], hashlib.sha256(), True

    def _take(self, edits: list[Edit]) -> None:
        for e in edits:
            self.letters.append(e.edit)
            if e.edit != DELETE:
                self.hash.update(f"{'' if self.empty else '\n'}{e.role}:{e.text}".encode())
                self.empty = False

    def add(self, turn, role, text):
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        fault, edits = self.conversation.add(turn, role, text)
        if fault:
            self.faults[fault] += 1
        self._take(edits)
        return []

    def finish(self):
        self._take(self.conversation.finish())
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return [(gaps, *self.faults.values(), self.illegal, self.conversation.cost, "".join(self.letters), self.hash.hexdigest())]


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, edit by edit: ``id``, ``step`` (from 0), ``edit``,
    ``turn``, ``fault``, ``role``, ``text``.

    ``edit`` is K (kept), R (kept under another role, ``role`` is the new one), D (deleted) or I
    (inserted, without a text).  Blank turns and repetitions of an earlier turn are deleted; a
    turn that does not end with a full stop, exclamation or question mark costs more to keep.

    Turns are taken by number, those without one first; ties by role, then text.  A NULL role
    or text is empty.  Turns without a conversation id form one conversation.  An empty table
    gives no rows.  The turns of a conversation pass through one task; it holds the piece under
    repair and 16 bytes for each different turn.
    """
    return _streamed(turns, conv_id, turn, role, text, _Turns, "step long, edit string, turn long, fault string, role string, text string")


def audit_conversations(
    turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with every conversation and what its repair (see `repair_turns`) costs: ``id``,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles cannot follow one another), ``cost``, ``audit``
    (the letters of the edits) and ``repaired_sha256`` (of the repaired ``role:text`` lines).

    ``ids`` names conversations to report even if they have no turns."""
    return _streamed(
        turns, conv_id, turn, role, text, _Audit,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string", ids,
    )
