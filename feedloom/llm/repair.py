"""Repairing conversations that lost, repeated or mislabelled turns, at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turn. A repair reads the turns in order and keeps, relabels or deletes each one,
and inserts empty turns where one is missing. It is deduced like a parse: an
item says what part of the conversation is repaired, a deduction joins one
turn's edit with a repaired rest. An agenda hands out items cheapest first
(Knuth's generalisation of Dijkstra's algorithm) and stops at the whole
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # keeping a sound turn costs nothing
ROLES = {"u": "user", "a": "assistant"}  # roles that a repair may give
# What may come next, by the initial of the role, and where that leads.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
MAY_END = ("start", "assistant")
BEFORE = {after: [(state, x) for state, ways in NEXT.items() for x, to in ways.items() if to == after] for after in NEXT}
BLANKS = " \t\n\x0b\f\r"
LONG_MAX = 2**63 - 1

Edit = tuple[str, str, int]  # K(eep), R(elabel), D(elete) or I(nsert); the initial it gives; its cost


def lightest_repair(turns: list[tuple[str, str | None]]) -> list[Edit]:
    """The cheapest edits for ``turns`` (initial of the role, fault), in order; of equally
    cheap ones, those whose letters come first in the alphabet.

    Items are a turn made into an initial, ``(i, x)``, and a repaired rest, ``(i, state)``.
    Their values are (cost, turns covered, letter of the first edit). Deductions
    never lower a value, and a lower value of a part never gives a higher one of
    the whole, so an item's first value is its best. Deductions of one
    item start with different letters, so the first letter settles every tie.
    """
    n = len(turns)
    agenda: list = [(0, 0, "", ("rest", n, state), None, None) for state in MAY_END]
    for i, (initial, fault) in enumerate(turns):
        heappush(agenda, (DELETE, 0, "D", ("turn", i, ""), None, None))
        if fault in (None, "truncated"):
            extra = TRUNCATED if fault else 0
            for x in {initial, *ROLES} & {"s", *ROLES}:
                kept = x == initial
                heappush(agenda, (extra + (0 if kept else RELABEL), 0, "K" if kept else "R", ("turn", i, x), None, None))
    best: dict = {}
    goal = ("rest", 0, "start")
    while goal not in best:
        value = heappop(agenda)
        cost, _, _, item, _, _ = value
        if item in best:
            continue
        best[item] = value
        kind, i, x = item
        if kind == "turn":
            joined = [(item, ("rest", i + 1, NEXT[state].get(x, state)), state) for state in NEXT if not x or x in NEXT[state]]
        else:
            joined = [(("turn", i - 1, y), item, state) for state, y in [*BEFORE[x], (x, "")]]
            for state, y in BEFORE[x]:
                if y in ROLES:
                    heappush(agenda, (cost + INSERT, n - i, "I", ("rest", i, state), y, item))
        for turn, rest, state in joined:
            if turn in best and rest in best:
                edit = best[turn]
                heappush(agenda, (edit[0] + best[rest][0], n - rest[1] + 1, edit[2], ("rest", rest[1] - 1, state), turn[2], rest))
    edits, item = [], goal
    while best[item][5]:
        cost, _, letter, _, initial, rest = best[item]
        edits.append((letter, initial, cost - best[rest][0]))
        item = rest
    return edits


def _columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in batch.columns))


def repair_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its edit, and the inserted ones: ``conv_id``, ``place`` (from 1), ``turn``, ``role``,
    ``text``, ``fault``, ``edit`` (K, R, D or I), ``new_role`` (null if deleted) and ``cost``. The rows
    of a conversation follow each other by ``place`` in one partition.

    Turns are taken by ``turn``, nulls first, then by role and text. The first fault counts: ``blank``
    (only white space), ``duplicate`` (role and text seen before in the conversation) or ``truncated``
    (does not end in ``.``, ``!`` or ``?``). Null roles and texts are empty. Rows without
    a conversation id form one conversation. Other columns are not read.

    An outline of each conversation is sorted before its texts, so a task holds
    a few values per turn and never the texts of a whole conversation.
    """
    given = rows.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    placed = given.withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    outline = F.struct(
        F.lit(False).alias("whole"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"),
        F.substring("role", 1, 1).alias("initial"), last.alias("last"), content.alias("content"),
    )
    nothing = F.lit(None).cast("string")
    whole = F.struct(F.lit(True).alias("whole"), "role", "text", nothing.alias("initial"), nothing.alias("last"), F.lit(None).cast("binary").alias("content"))
    twice = placed.select("conv_id", "at", "turn", F.inline(F.array(outline, whole))).sortWithinPartitions("conv_id", "whole", "at")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: list[tuple[str, str | None]] = []
        seen: set[bytes] = set()
        edits: list[Edit] = []
        place = 0
        for batch in batches:
            out = []
            for conv, at, turn, is_whole, role, text, initial, last, content in _columns(batch):
                if not is_whole:
                    if at == 1:
                        turns, seen = [], set()
                    fault = "blank" if not last else "duplicate" if content in seen else None if last in ".!?" else "truncated"
                    seen.add(content)
                    turns.append((initial, fault))
                    continue
                if at == 1:
                    edits, place = lightest_repair(turns)[::-1], 0
                met = False  # this turn's own edit; the last turn also takes what is inserted after it
                while edits and (not met or at == len(turns)):
                    edit, x, cost = edits[-1]
                    if edit != "I" and met:
                        break
                    edits.pop()
                    place += 1
                    if edit == "I":
                        out.append((conv, place, None, None, None, None, edit, ROLES[x], cost))
                    else:
                        met = True
                        new_role = {"K": role, "R": ROLES.get(x), "D": None}[edit]
                        out.append((conv, place, turn, role, text, turns[at - 1][1], edit, new_role, cost))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types(batch))], names=names)

    names = ["conv_id", "place", "turn", "role", "text", "fault", "edit", "new_role", "cost"]
    types = lambda batch: [batch.schema.field("conv_id").type, pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64()]
    return twice.mapInArrow(
        repair,
        f"conv_id {given.schema['conv_id'].dataType.simpleString()}, place long, turn long, role string, text string, "
        "fault string, edit string, new_role string, cost long",
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation in the result of ``repair_turns``: ``gaps`` (turn numbers missing between the
    first and the last), the turns that are ``blank``, ``duplicate`` and ``truncated``, ``illegal``
    neighbours by their given roles, the ``cost`` of the repair, its edits (``audit``), and
    ``repaired_sha256``, a digest of the repaired turns as lines ``role:text``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            out = []
            for conv, place, turn, role, text, fault, edit, new_role, cost in _columns(batch):
                if place == 1:
                    if state:
                        out.append(state.row())
                    state = _Summary(conv)
                state.add(turn, role, text, fault, edit, new_role, cost)
            if out:
                yield table(out, batch)
        if state:
            yield table([state.row()], batch)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def table(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return turns.mapInArrow(
        report,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
        "truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )


class _Summary:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv):
        self.conv, self.cost, self.illegal = conv, 0, 0
        self.first = self.last = self.initial = None
        self.numbers = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if new_role is not None:
            self.digest.update(f"{chr(10) * (self.lines > 0)}{new_role}:{text or ''}".encode())
            self.lines += 1
        if edit == "I":
            return
        if turn is not None and turn != self.last:  # turns come in order
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = role[:1]

    def row(self) -> tuple:
        gaps = 0 if self.first is None else min(LONG_MAX, self.last - self.first + 1 - self.numbers)
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())
