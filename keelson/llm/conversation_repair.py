"""Repair of chat conversations by depth-first branch-and-bound.

A conversation is well formed if an optional system turn is followed by pairs of a user and
an assistant turn. Each turn can be kept, given to the user or the assistant, or deleted, and
empty turns can be inserted. Of all edits that make a conversation well formed the search
returns the cheapest and, of equally cheap ones, those whose initials come first in ASCII.

The search sees only the first letter of each turn's role and its fault, never its text.
Turns are spread over tasks in order, so a conversation of any length is cut into fragments.
A fragment is solved for every state it can start and end in, and the solutions are joined.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import materialize

WHOLE, BLANK, DUPLICATE, TRUNCATED = range(4)  # faults of a turn
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5  # costs; the last is for leaving a truncated turn
SEGMENT = 32  # turns searched at once
_SPACE = " \t\n\v\f\r"

# What the repaired turns end with so far: nothing, a system, a user or an assistant turn.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_WANTED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # the turn that a new role or an insertion gives
NAMES = {"u": "user", "a": "assistant"}

_ORDER = ["turn", "role", "digest"]  # Spark sorts missing values first

Solution = tuple[int, str]  # cost and the initials of the edits
Table = dict[tuple[int, int], Solution]  # by first and last state


@functools.lru_cache(maxsize=1 << 16)  # short conversations often have the same roles and faults
def cheapest_edits(turns: tuple[tuple[str, int], ...], start: int = START, ends: tuple[int, ...] = COMPLETE) -> Solution | None:
    """The cheapest edits of turns (role initial, fault) that lead from state ``start`` to one of ``ends``.

    A depth-first search with an explicit stack. A prefix is given up if its cost and the least
    cost of the turns after it exceed the best complete solution, or if another prefix reached
    the same turn in the same state at less cost or with smaller initials.
    """
    bounds = [0] * (len(turns) + 1)  # of the turns from each on, wherever the roles lead
    for at in reversed(range(len(turns))):
        bounds[at] = bounds[at + 1] + (DELETE if turns[at][1] else KEEP)
    best: Solution | None = None
    reached: dict[tuple[int, int], Solution] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, edits, at, state = stack.pop()
        if best and (cost + bounds[at], edits) > best:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(turns) and state in ends:
            best = min(best or (cost, edits), (cost, edits))
        wanted = _WANTED[state]
        branches = [(cost + INSERT, edits + "I", at, _NEXT[state, wanted])]
        if at < len(turns):
            initial, fault = turns[at]
            branches.append((cost + DELETE, edits + "D", at + 1, state))
            if fault not in (BLANK, DUPLICATE):
                left = cost + (UNFINISHED if fault else 0)
                branches.append((left + REROLE, edits + "R", at + 1, _NEXT[state, wanted]))
                if (state, initial) in _NEXT:
                    branches.append((left + KEEP, edits + "K", at + 1, _NEXT[state, initial]))
        # The most promising branch is taken first.
        stack += sorted(branches, key=lambda b: (b[0] + bounds[b[2]], b[1]), reverse=True)
    return best


def _joined(left: Table, right: Table) -> Table:
    """Solutions of two neighbouring stretches of turns as those of both together."""
    found: Table = {}
    for (a, b), (cost, edits) in left.items():
        for c in STATES:
            if (b, c) in right:
                more, further = right[b, c]
                found[a, c] = min(found.get((a, c), (cost + more, edits + further)), (cost + more, edits + further))
    return found


def _folded(tables: list[Table]) -> Table:
    """Neighbours are joined in pairs, so that initials are copied once per doubling."""
    while len(tables) > 1:
        tables = [_joined(*tables[at:at + 2]) if at + 1 < len(tables) else tables[at] for at in range(0, len(tables), 2)]
    return tables[0]


def _solved(turns: list[tuple[str, int]]) -> Table:
    """The solutions of a fragment between all states."""
    return _folded([{(a, b): found for a in STATES for b in STATES
                     if (found := cheapest_edits(tuple(turns[at:at + SEGMENT]), a, (b,)))}
                    for at in range(0, len(turns), SEGMENT)])


def _complete(table: Table) -> Solution:
    return min(table[START, end] for end in COMPLETE if (START, end) in table)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their faults: (conv_id, turn, role, digest, copies, initial, fault, seen).

    ``digest`` stands for the text and ``copies`` counts equal rows. ``fault`` is that of the
    turn alone; ``seen`` is true if an earlier turn has the same role and text.
    """
    text = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), WHOLE).otherwise(TRUNCATED)
    distinct = (_filled(turns).groupBy("conv_id", "turn", "role", "digest", fault.alias("fault"))
                .agg(F.count(F.lit(1)).alias("copies")))
    place = F.struct(F.col("turn").isNotNull(), "turn")  # turns without a number come first
    first = distinct.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first"))
    return (distinct.join(first, ["conv_id", "role", "digest"])
            .select("conv_id", "turn", "role", "digest", "copies", F.left("role", F.lit(1)).alias("initial"), "fault",
                    (place != F.col("first")).alias("seen")))


def _filled(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, digest); a missing role or text counts as one space."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    return (turns.where("conv_id IS NOT NULL")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                    F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
_FRAGMENT = {"conv_id": pa.int64(), "part": pa.int32(), "first": pa.string(), "last": pa.string(), "illegal": pa.int64(),
             "cost": pa.int64(), "audit": pa.string(), "solutions": pa.list_(pa.struct(
                 [("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))}


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve conversations given as ordered rows (conv_id, part, initial, fault, seen, copies).

    The first and the last conversation of a task may go on in its neighbours. They return
    the solutions between all states, the others their cost and audit.
    """
    groups, found, first = itertools.groupby(_rows(batches), key=lambda row: row[0]), [], True
    group = next(groups, None)
    while group:
        conv, part, turns = group[0], None, []
        for _, part, initial, fault, seen, copies in group[1]:
            repeated = fault if fault == BLANK else DUPLICATE
            turns += [(initial, repeated if seen else fault)] + [(initial, repeated)] * (copies - 1)
        group = next(groups, None)
        illegal = sum((a[0], b[0]) not in _PAIRS for a, b in zip(turns, turns[1:]))
        ends = turns[0][0], turns[-1][0]
        if first or group is None:
            solutions = [{"start": a, "end": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in _solved(turns).items()]
            found.append((conv, part, *ends, illegal, None, None, solutions))
        else:
            solved = cheapest_edits(tuple(turns)) if len(turns) <= SEGMENT else _complete(_solved(turns))
            found.append((conv, part, *ends, illegal, *solved, None))
        first = False
        if len(found) == 1000 or group is None:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _FRAGMENT.values())], list(_FRAGMENT))
            found = []


def _continued(parts: pd.DataFrame) -> pd.DataFrame:
    """One conversation's fragments joined in order."""
    parts = parts.sort_values("part")
    illegal = parts["illegal"].sum() + sum(pair not in _PAIRS for pair in zip(parts["last"][:-1], parts["first"][1:]))
    cost, audit = _complete(_folded([{(s["start"], s["end"]): (s["cost"], s["audit"]) for s in found}
                                     for found in parts["solutions"]]))
    return pd.DataFrame({"conv_id": parts["conv_id"].iloc[:1], "illegal": illegal, "cost": cost, "audit": audit})


def diagnosed(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    Turns are taken by number, those without one first, and turns of one number by role and a
    digest of the text. ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    such fault: no visible character; role and text of an earlier turn; no end of sentence.
    ``illegal`` counts neighbours whose roles may not follow each other, and ``gaps`` the
    numbers missing between the smallest and the largest. ``audit`` has one letter per edit:
    K keep, R new role, D delete, I insert. Blank and repeated turns are always deleted.

    A missing role or text counts as one space. Rows without conv_id take no part.
    """
    spark = turns.sparkSession
    marked = materialize(marked_turns(turns), run_dir(spark, "marked_turns"))
    copies, blank, seen = F.col("copies"), F.col("fault") == BLANK, F.col("seen")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(blank, copies).otherwise(0)).alias("blank"),
        F.sum(F.when(blank, 0).when(seen, copies).otherwise(copies - 1)).alias("duplicate"),
        F.count_if((F.col("fault") == TRUNCATED) & ~seen).alias("truncated"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", *_ORDER]
    schema = ("conv_id long, part int, first string, last string, illegal long, cost long, audit string, "
              "solutions array<struct<start: int, end: int, cost: long, audit: string>>")
    fragments = materialize(
        marked.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .select("conv_id", F.spark_partition_id().alias("part"), "initial", "fault", "seen", "copies")
        .mapInArrow(_fragments, schema), run_dir(spark, "conversation_fragments"))
    edits = ["conv_id", "illegal", "cost", "audit"]
    cut = (fragments.where("audit IS NULL").groupBy("conv_id")
           .applyInPandas(_continued, "conv_id long, illegal long, cost long, audit string"))
    return counts.join(fragments.where("audit IS NOT NULL").select(*edits).unionByName(cut), "conv_id")


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """(conv_id, role, text) of repaired turns, from rows (conv_id, role, text) in order.

    The first row of a conversation holds its audit as text.
    """
    for conv, rows in itertools.groupby(_rows(batches), key=lambda row: row[0]):
        state = START
        for edit in next(rows)[2]:
            _, role, text = next(rows) if edit != "I" else (conv, "", "")
            if edit in "RI":
                role = NAMES[_WANTED[state]]
            if edit != "D":
                state = _NEXT[state, role[0]]
                yield conv, role, text


def _ordered(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, role, text) with each conversation in one task, led by its audit."""
    lead = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = lead.unionByName(_filled(turns).withColumn("kind", F.lit(1)))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER).select("conv_id", "role", "text")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits of ``audits`` (conv_id, audit), from 0.

    Texts stream through the tasks, so no conversation has to fit into memory.
    """

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, place, role, text) for conv, turns in itertools.groupby(_edited(batches), key=lambda row: row[0])
                for place, (_, role, text) in enumerate(turns))
        while part := list(itertools.islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part), [pa.int64(), pa.int64(), pa.string(), pa.string()])],
                ["conv_id", "place", "role", "text"])

    return _ordered(turns, audits).mapInArrow(placed, "conv_id long, place long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the repaired turns as lines ``role:text``; none for conversations left empty."""

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, turns in itertools.groupby(_edited(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(turns):
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": [conv], "sha256": [digest.hexdigest()]})

    return _ordered(turns, audits).mapInArrow(digested, "conv_id long, sha256 string")
