"""Conversation repair against every possible edit and against a plain search. Turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.llm import conversation_repair as repair

EDITS = {"K": 0, "D": 2, "Ru": 1, "Ra": 1, "Iu": 5, "Ia": 5}
TURNS = st.lists(st.tuples(st.sampled_from("suax"), st.integers(0, 3)), max_size=3)


def outcome(turns, edits):
    """(cost, audit) of one list of edits, or None if it does not repair the turns."""
    cost, roles, left = 0, "", list(turns)
    for edit in edits:
        cost += EDITS[edit]
        initial, fault = left.pop(0) if edit[0] != "I" else ("", 0)
        if edit != "D":
            if fault in (repair.BLANK, repair.DUPLICATE):
                return None
            cost += 5 * (fault == repair.TRUNCATED)
            roles += edit[1:] or initial
    return (cost, "".join(e[0] for e in edits)) if re.fullmatch("(s?(ua)+)?", roles) else None


@settings(max_examples=60, deadline=None)
@given(TURNS)
def test_no_other_edits_are_cheaper(turns):
    every = (edits for size in range(len(turns) + 3) for edits in itertools.product(EDITS, repeat=size)
             if sum(e[0] != "I" for e in edits) == len(turns))
    assert repair.cheapest_edits(tuple(turns)) == min(filter(None, (outcome(turns, edits) for edits in every)))


def plain_repair(turns):
    """(cost, audit) turn by turn, with the best edits so far for each state."""
    def with_insertions(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                after = repair._NEXT[state, repair._WANTED[state]]
                best[after] = min(best.get(after, (1e9, "")), (cost + 5, edits + "I"))
        return best

    best = with_insertions({repair.START: (0, "")})
    for initial, fault in turns:
        reached = {}
        for state, (cost, edits) in best.items():
            options = [(state, cost + 2, "D")]
            if fault not in (repair.BLANK, repair.DUPLICATE):
                cost += 5 * (fault == repair.TRUNCATED)
                options.append((repair._NEXT[state, repair._WANTED[state]], cost + 1, "R"))
                if (state, initial) in repair._NEXT:
                    options.append((repair._NEXT[state, initial], cost, "K"))
            for after, price, edit in options:
                reached[after] = min(reached.get(after, (1e9, "")), (price, edits + edit))
        best = with_insertions(reached)
    return min(best[end] for end in repair.COMPLETE if end in best)


def expected(rows):
    """A plain reading of one conversation: rows (turn, role, text) in order."""
    seen, marked = set(), []
    for _, role, text in rows:
        visible = (text or " ").strip(" \t\n\v\f\r")
        if not visible:
            fault = repair.BLANK
        elif (role, text) in seen:
            fault = repair.DUPLICATE
        else:
            fault = repair.WHOLE if visible[-1] in ".!?" else repair.TRUNCATED
        seen.add((role, text))
        marked.append(((role or " ")[:1], fault))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    cost, audit = plain_repair(marked)
    lines, state, left = [], repair.START, list(rows)
    for edit in audit:
        _, role, text = left.pop(0) if edit != "I" else (0, "", "")
        if edit in "RI":
            role = {"u": "user", "a": "assistant"}[repair._WANTED[state]]
        if edit != "D":
            state = repair._NEXT[state, role[0]]
            lines.append(f"{role}:{text}")
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{name: sum(fault == kind for _, fault in marked)
               for name, kind in (("blank", repair.BLANK), ("duplicate", repair.DUPLICATE), ("truncated", repair.TRUNCATED))},
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
            "cost": cost, "audit": audit}, lines


@pytest.fixture(scope="module")
def conversations():
    """Short, long and odd conversations, by id."""
    draw = random.Random(5)

    def turn(at):
        return (at, draw.choice(["system"] + ["user", "assistant"] * 4),
                draw.choice([f"Line {at}.", f"Line {at}.", f"Line {at}", "Yes!", "", " \n", f"Ask {at}? \t"]))

    made = {conv: [turn(at) for at in range(draw.randint(1, 9))] for conv in range(60)}
    made[60] = [turn(at) for at in range(0, 1500, 2)]  # spans several tasks
    made[61] = [(None, "user", "No number.")] + [(7, "user", "Twice.")] * 3
    made[62] = [(1, None, "Nobody's."), (2, "user", None), (3, "", "Empty role.")]
    return made


def test_conversations_equal_a_plain_repair(spark, conversations):
    rows = [(conv, *turn, "other") for conv, turns in conversations.items() for turn in turns] + [(None, 1, "user", "a.", "")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = repair.diagnosed(turns)
    rows, audits = {r["conv_id"]: r.asDict() for r in found.collect()}, found.select("conv_id", "audit")
    assert rows.keys() == conversations.keys()
    lines = {conv: [] for conv in conversations}
    for r in repair.repaired_turns(turns, audits).orderBy("conv_id", "place").collect():
        assert r["place"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    digests = dict(repair.repaired_digests(turns, audits).collect())
    for conv, given_turns in conversations.items():
        wanted, repaired = expected(given_turns)
        assert rows[conv] == {"conv_id": conv, **wanted}
        assert lines[conv] == repaired
        assert digests.get(conv) == (hashlib.sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = repair.diagnosed(turns)
    assert found.count() == 0
    assert repair.repaired_digests(turns, found.select("conv_id", "audit")).count() == 0
