"""K-d tree shards: balance, gapless slots and odd rows. All rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from keelson.llm.sharding import _leaf, kd_shards, kd_tree

DIMENSIONS = {"n_chars": "number", "lang": "category", "source": "category"}


def by_shard(out):
    found = defaultdict(list)
    for r in out.collect():
        found[r.shard].append(r)
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


def test_shards_hold_equal_bytes_despite_a_hot_source(documents):
    draw = random.Random(4)
    rows = [(i, None, draw.choice(["en", "de", None]), draw.choice(["hot"] * 9 + [f"s{i}"]), int(draw.paretovariate(1.5) * 50))
            for i in range(6000)]
    out = kd_shards(documents(rows), F.least("n_chars", F.lit(2000)), DIMENSIONS, 12)
    sizes = [sum(min(r.n_chars, 2000) for r in rows) for rows in by_shard(out).values()]
    assert len(sizes) == 12 and out.count() == 6000
    assert max(sizes) - min(sizes) < 0.06 * sum(sizes) / 12


def plain_split(rows, first, leaves):
    """{row id: shard} by cutting (id, size, keys) at the weighted median of the widest dimension."""
    if leaves == 1 or not rows:
        return {row[0]: first for row in rows}
    spans = [max(column) - min(column) for column in zip(*(keys for _, _, keys in rows))]
    wide = spans.index(max(spans))
    target, below = sum(size for _, size, _ in rows) * (leaves // 2) / leaves, 0
    for key in sorted({keys[wide] for _, _, keys in rows}):
        size = sum(size for _, size, keys in rows if keys[wide] == key)
        if below + size >= target:
            break
        below += size
    with_key = below + size - target <= target - below
    left = [row for row in rows if row[2][wide] < key or with_key and row[2][wide] == key]
    return plain_split(left, first, leaves // 2) | plain_split(
        [row for row in rows if row not in left], first + leaves // 2, leaves - leaves // 2)


def test_tree_equals_a_plain_recursive_split(spark):
    draw = random.Random(9)
    rows = [(i, draw.randrange(1, 50), (draw.randrange(2000), int(draw.paretovariate(1) * 100), draw.randrange(3) * 900))
            for i in range(300)]
    table = spark.createDataFrame([(i, size, *keys) for i, size, keys in rows], "id long, _size long, a long, b long, c long")
    keys = [F.col(name) for name in "abc"]
    for shards in (1, 2, 7, 16):
        tree = kd_tree(table, shards, keys)
        found = {r.id: r.shard for r in table.select("id", _leaf(tree, keys, lambda n: n.first).alias("shard")).collect()}
        assert found == plain_split(rows, 0, shards)


def test_target_bytes_sets_the_number_of_shards(documents):
    out = kd_shards(documents([(i, "x") for i in range(1000)]), F.lit(10), DIMENSIONS, target_bytes=2500)
    assert sorted(len(rows) for rows in by_shard(out).values()) == [250] * 4


def test_odd_rows(documents):
    rows = [(1, "a", None, None, None), (1, "a", None, None, None), (None, None, "en", "s", 5), (2, "", "en", "s", -3)]
    docs = documents([(*r, "z", 1) for r in rows], ", shards string, size int")
    assert sum(map(len, by_shard(kd_shards(docs, F.lit(1), DIMENSIONS, 3)).values())) == 4
    assert kd_shards(documents([]), F.lit(1), DIMENSIONS, 4).count() == 0
