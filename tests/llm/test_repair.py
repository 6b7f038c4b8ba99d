"""Conversation repair against all repairs there are, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedloom.llm import repair

NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost and edits by trying everything, from the last turn back, with the whole string of edits in hand."""
    after = None
    for i in range(len(turns), -1, -1):
        now = {}
        for state in NEXT:
            ways = [(0, "")] if i == len(turns) and state in ("start", "assistant") else []
            if i < len(turns):
                initial, fault = turns[i]
                ways.append((after[state][0] + 3, "D" + after[state][1]))
                for x, to in NEXT[state].items() if fault not in ("blank", "duplicate") else ():
                    cost = after[to][0] + (fault == "truncated")
                    ways += [(cost, "K" + after[to][1])] * (x == initial) + [(cost + 2, "R" + after[to][1])] * (x in "ua")
            now[state] = min(ways, default=(10**9, ""))
        for _ in NEXT:  # inserting up to as many turns as there are states
            for state, ways in NEXT.items():
                for x, to in ways.items():
                    if x in "ua":
                        now[state] = min(now[state], (now[to][0] + 2, "I" + now[to][1]))
        after = now
    return after["start"]


def report(rows):
    """What ``repair_report`` says of one conversation's rows (turn, role, text)."""
    rows = sorted(((n, r or "", t or "") for n, r, t in rows), key=lambda r: (r[0] is not None, r))
    seen, turns = set(), []
    for _, role, text in rows:
        kept = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = cheapest(turns)
    lines, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            before = lines[-1][0] if lines else "a"
            lines.append(f"{role if edit == 'K' else ROLES['u' if before in 'as' else 'a']}:{text}")
    numbers = {n for n, _, _ in rows if n is not None}
    initials = [r[:1] for _, r, _ in rows]
    faults = [f for _, f in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_agenda_finds_the_first_of_the_cheapest_repairs():
    draw = random.Random(1)
    for _ in range(3000):
        turns = [(draw.choice("suauax"), draw.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 9))]
        edits = repair.lightest_repair(turns)
        assert (sum(cost for _, _, cost in edits), "".join(e for e, _, _ in edits)) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(x for _, x, _ in edits))


def test_reports(spark):
    draw = random.Random(2)
    texts = ["Hi.", "Hi.", "no end", "", " \n", None, "é? \t", "Really!"]
    rows = []
    for conversation in [*range(60), None]:
        for _ in range(draw.randint(1, 9)):
            row = (conversation, draw.choice([None, 0, 1, 2, 3, 4, 9]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice(texts), "x")
            rows += [row] * draw.choice([1, 1, 1, 2])
    rows += [(99, i, ("user", "assistant")[i % 2], f"{i}.", "x") for i in range(700)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(repair.repair_turns(frame)).collect()}
    assert got == {c: report([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_turns_of_a_repair(spark):
    rows = spark.createDataFrame([("a", 2, "assistant", "Yes."), ("a", 1, "assistant", "Is it?"), ("a", 3, "user", "")], "id string, turn int, role string, text string")
    got = repair.repair_turns(rows, conversation="id").orderBy("place").collect()
    assert [(r.edit, r.new_role, r.text, r.fault, r.cost) for r in got] == [
        ("R", "user", "Is it?", None, 2), ("K", "assistant", "Yes.", None, 0), ("D", None, "", "blank", 3)
    ]


@pytest.mark.parametrize("schema", ["conv_id long, turn long, role string, text string"])
def test_no_turns(spark, schema):
    assert repair.repair_report(repair.repair_turns(spark.createDataFrame([], schema))).count() == 0
