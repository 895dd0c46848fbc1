"""SimHash groups against a brute-force comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from keelson.llm import simhash


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int], radius: int) -> dict[int, int]:
    group = {d: d for d in values}
    for a, b in combinations(values, 2):
        if (values[a] ^ values[b]).bit_count() <= radius and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return group


@given(st.text(alphabet="aB \t\n\x0b\x1c\x85é ", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == plain_fingerprint(text)


def test_masks_leave_out_any_four_positions():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    outside = [{i for i in range(64) if not mask >> i & 1} for mask in masks]
    chosen = random.Random(1)
    for _ in range(2000):
        places = set(chosen.sample(range(64), 4))
        assert any(places <= free for free in outside)


def test_forest_joins_what_lies_within_the_radius():
    draw = np.random.default_rng(3)
    value = draw.integers(0, 1 << 12, 400).astype(np.uint64)
    bucket = np.sort(draw.integers(0, 5, 400))
    node, root = simhash.bucket_forest(bucket, value, 2)
    found = simhash.component_roots(400, node, root)
    for b in range(5):
        rows = np.flatnonzero(bucket == b)
        expected = plain_groups({int(r): int(value[r]) for r in rows}, 2)
        assert {int(r): int(found[r]) for r in rows} == expected


def test_groups_equal_all_pairs(documents):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["ab", "cd", "ef", "gh", "ij", "kl"], k=300)) for _ in range(8)]
    rows = []
    for i in range(160):  # near copies: a few words of a base text changed
        words = draw.choice(texts).split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(300)] = "x"
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "ONE"), (1005, "z " * 200_000)]
    out = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(rows)).collect()}
    values = {d: plain_fingerprint(t) for d, t in rows}
    assert {d: r.fingerprint % 2**64 for d, r in out.items()} == values
    assert {d: r.component_id for d, r in out.items()} == plain_groups(values, 4)


def test_many_fingerprints_in_a_bucket_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    draw = random.Random(7)
    values = {i: sum(1 << b for b in draw.sample(range(12), 3)) for i in range(60)}
    nodes = spark.createDataFrame(list(values.items()), "node long, fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(nodes, 4).collect()]
    a, b = np.array(links).T
    assert dict(enumerate(simhash.component_roots(60, a, b).tolist())) == plain_groups(values, 4)


def test_one_document_of_each_group_stays(documents):
    long = "some words that are long enough for several shingles to be made of them"
    rows = [(3, long), (1, long), (7, "other text of its own with words"), (7, "other text of its own with words"),
            (None, long), (8, None), (9, "")]
    docs = documents([(*r, "en", "web", 1, "a", 2) for r in rows], ", fingerprint string, component_id int")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 7, 8]


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents([])).count() == 0
    assert simhash.one_per_group(documents([])).count() == 0


def test_bucket_entries_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(100).selectExpr("id AS node", "id * 3 AS fingerprint").write.parquet(f"{tmp_path}/nodes")
    simhash.fingerprint_links(spark.read.parquet(f"{tmp_path}/nodes"), 4).explain()
    assert "Broadcast" not in capsys.readouterr().out
