"""Cheapest repair of damaged conversations, as a lightest derivation.

A repaired conversation may open with a system turn, then user and assistant
turns alternate, and the assistant speaks last. Each turn is kept, given another role or
deleted, and empty turns may be inserted. Repairs are deductions: an item
says that the first turns of a conversation are settled and who spoke last, and
an edit derives the next item from it at a cost. Items wait in an agenda and
leave it by cost, then by settled turns, then by their edits in ASCII order. No
edit makes an item lighter in that order, so the first complete conversation to
leave the agenda is the best one.

Long conversations are settled piece by piece: after each piece, only the edits
on which all items that can still win agree are final. A task therefore holds one
piece and its open edits, not a whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
PIECE_TURNS = 256

# Who spoke last: nobody, the system, the user, the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {"u": "user", "a": "assistant"}
# An item that costs this much more than another can always be reached from it for less.
_HOPELESS = 7

_STEPS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string()),
                    ("turn", pa.int64()), ("found_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
_STEPS_SQL = "conv_id long, step long, edit string, cost long, fault string, turn long, found_role string, role string, text string"
_REPORT = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                    + [("audit", pa.string()), ("repaired_sha256", pa.string())])
_REPORT_SQL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "repaired_sha256 string")


def _allowed(last: int, initial: str) -> bool:
    return initial == _NEXT[last] or (initial == "s" and last == _START)


@lru_cache(maxsize=1 << 16)
def lightest_edits(turns: str, items: tuple[tuple[int, int, str], ...], complete: bool) -> tuple[tuple[int, int, str], ...]:
    """Settle some turns, from items (cost, last speaker, edits) to items.

    A turn is its role's first letter (anything but s, u and a must change), in
    upper case if the text is truncated, or ``-`` if the turn must go. ``complete``
    asks for the best item that ends the conversation, else for all that can still win.
    """
    agenda = [(cost, 0, edits, last) for cost, last, edits in items]
    heapq.heapify(agenda)
    settled, out = set(), []
    while agenda:
        cost, at, edits, last = heapq.heappop(agenda)
        if out and cost > out[0][0] + _HOPELESS:
            break
        if (at, last) in settled:
            continue
        settled.add((at, last))
        if at == len(turns):
            if not complete:
                out.append((cost, last, edits))
            elif last in (_START, _ASSISTANT):
                return ((cost, last, edits),)
        else:
            turn = turns[at]
            heapq.heappush(agenda, (cost + COSTS[DELETE], at + 1, edits + DELETE, last))
            if turn != "-":
                extra = TRUNCATED_COST if turn.isupper() else 0
                if _allowed(last, turn.lower()):
                    heapq.heappush(agenda, (cost + extra, at + 1, edits + KEEP, _AFTER[turn.lower()]))
                heapq.heappush(agenda, (cost + extra + COSTS[REROLE], at + 1, edits + REROLE, _AFTER[_NEXT[last]]))
        heapq.heappush(agenda, (cost + COSTS[INSERT], at, edits + INSERT, _AFTER[_NEXT[last]]))
    return tuple(out)


class _Conversation:
    """Takes the turns of one conversation in order and gives out those whose edits are final."""

    def __init__(self, conv_id: int):
        self.conv_id, self.step, self.last = conv_id, 0, _START
        self.items: tuple = ((0, _START, ""),)
        self.turns: list[tuple] = []
        self.codes: list[str] = []

    def add(self, turn: int | None, role: str | None, text: str | None, repeats: bool) -> Iterator[tuple]:
        said = (text or "").rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if repeats else "truncated" if said[-1] not in ".!?" else None
        initial = (role or "")[:1]
        initial = initial if initial in _AFTER else "x"
        self.codes.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        self.turns.append((turn, role, text, fault))
        if len(self.codes) >= PIECE_TURNS:
            yield from self.settle(False)

    def settle(self, complete: bool) -> Iterator[tuple]:
        self.items = lightest_edits("".join(self.codes), self.items, complete)
        self.codes.clear()
        final = commonprefix([edits for _, _, edits in self.items])
        self.items = tuple((cost, last, edits[len(final):]) for cost, last, edits in self.items)
        used = 0
        for edit in final:
            turn, found, text, fault = (None, None, "", None) if edit == INSERT else self.turns[used]
            used += edit != INSERT
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit == DELETE:
                role = text = None
            else:
                initial = found[:1] if edit == KEEP else _NEXT[self.last]
                role = found if edit == KEEP else _ROLES[initial]
                self.last = _AFTER[initial]
            yield self.conv_id, self.step, edit, cost, fault, turn, found, role, text
            self.step += 1
        del self.turns[:used]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def steps() -> Iterator[tuple]:
        conversation = None
        for conv_id, turn, role, text, repeats in _rows(batches):
            if conversation is None or conversation.conv_id != conv_id:
                if conversation is not None:
                    yield from conversation.settle(True)
                conversation = _Conversation(conv_id)
            yield from conversation.add(turn, role, text, repeats)
        if conversation is not None:
            yield from conversation.settle(True)

    return _batches(steps(), _STEPS)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row per ``step``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``step`` (from 0), ``edit`` (K keep, R other role, D delete, I insert), its ``cost``,
    the turn's ``fault`` (blank, duplicate or truncated), ``turn`` and ``found_role`` as found,
    and ``role`` and ``text`` after the repair (null if deleted). Rows are in order of
    ``conv_id`` and ``step`` within their partition, and a conversation lies in one.

    Turns are taken by number, null first; those with one number by role and text. Roles
    count by their first letter. A null text is blank, and a null role must change. Rows
    without a ``conv_id`` form a conversation.
    """
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").repartition("conv_id")
            .withColumn("nth", F.row_number().over(same)).sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
            .select("conv_id", "turn", "role", "text", F.expr("nth > 1").alias("repeats")).mapInArrow(_repair, _STEPS_SQL))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        current, started = None, False
        for conv_id, _, edit, cost, fault, turn, found, role, text in _rows(batches):
            if not started or conv_id != current:
                if started:
                    yield summary()
                current, started = conv_id, True
                faults, numbers, illegal, total, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, [None, None, 0], 0, 0, []
                digest, before, lines = hashlib.sha256(), None, 0

                def summary() -> tuple:
                    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
                    return (current, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest())
            audit.append(edit)
            total += cost
            if fault:
                faults[fault] += 1
            if edit != INSERT:
                initial = (found or " ")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != numbers[1]:
                    numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            if edit != DELETE:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if started:
            yield summary()

    return _batches(reports(), _REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation in ``conversations`` (column ``conv_id``, repeats do not matter).

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns with that fault, ``illegal`` the neighbours that may not follow each other.
    ``cost`` and ``audit`` are the repair's cost and edits, ``repaired_sha256`` is the digest of its
    lines ``role:text``. A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    report = repaired_turns(turns).mapInArrow(_summaries, _REPORT_SQL).withColumnRenamed("conv_id", "id")
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    empty = {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return ids.join(report, F.expr("conv_id <=> id"), "left").drop("id").withColumns(
        empty | {"audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))})
