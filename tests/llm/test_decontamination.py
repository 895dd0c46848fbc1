"""Benchmark copies: exact, edited and partial ones, against documents without any. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelson.llm import decontamination
from keelson.llm.decontamination import PASSAGE, contaminated, local_alignment, without_benchmarks


def plain_alignment(a: list[int], b: list[int]) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


WORDS = st.lists(st.integers(2, 5), min_size=1, max_size=9)


@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=4))
def test_alignment_fills_the_smith_waterman_table(pairs):
    def padded(rows, filler):
        width = max(map(len, rows))
        return np.array([r + [filler] * (width - len(r)) for r in rows], np.uint32)

    found = local_alignment(padded([a for a, _ in pairs], 0), padded([b for _, b in pairs], 1))
    assert found.tolist() == [plain_alignment(a, b) for a, b in pairs]


def test_copies_are_found_and_clean_documents_stay(spark, documents):
    draw = random.Random(6)

    def text(n):
        return " ".join("".join(draw.choices(["ka", "lu", "mo", "ni", "the"], k=draw.randrange(1, 5))) for _ in range(n))

    items = {i: text(draw.randrange(15, 50)) for i in range(20)} | {50: text(3 * PASSAGE), 51: None, 52: "", 53: "one two"}
    rows, expected = [], set()
    for i in range(400):
        body, item = text(60), draw.randrange(20)
        if i % 4 == 0:
            words = items[item].split()
            for _ in range(len(words) // 12 if i % 8 else 0):  # an edited copy
                words[draw.randrange(len(words))] = "changed"
            body = f"{body}\n{' '.join(words).upper()}, {text(20)}"
            expected.add((i, item))
        rows.append((i, body))
    part = " ".join(items[50].split()[150:300])
    rows += [(1000, f"{text(9)} {part}"), (1001, None), (1002, ""), (1003, text(50_000)), (None, "one two"), (1004, items[0]), (1004, items[0])]
    expected |= {(1000, 50), (1004, 0), (None, 53)}  # a text of two words is found as a whole
    docs = documents([(*r, None, None, 1, "x") for r in rows], ", score string")
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, table).collect()}
    assert found == expected
    kept = without_benchmarks(docs, table)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - len(expected)  # one id is there twice, and rows without id stay
    assert contaminated(docs, table.limit(0)).count() == 0 and contaminated(documents([]), table).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark, documents):
    words = [f"word{i}" for i in range(40)]
    edited = [f"new{i}" if i % 8 == 7 else w for i, w in enumerate(words)]
    docs = documents([(1, " ".join(words)), (2, " ".join(edited)), (None, " ".join(edited))])
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.score, r.matched) for r in contaminated(docs, items).collect()}
    assert found == {(1, 7, 1.0, 40), (2, 7, 31 / 40, 31), (None, 7, 31 / 40, 31)}  # 35 words less 4 changes between them


@pytest.mark.parametrize("common", [0, decontamination.COMMON])
def test_all_alignments_of_the_least_score_are_found(spark, documents, monkeypatch, common):
    monkeypatch.setattr(decontamination, "COMMON", common)
    draw = random.Random(3)
    items = {i: [draw.randrange(2, 60) for _ in range(draw.randrange(3, 40))] for i in range(12)}
    texts = {}
    for doc in range(240):
        copy = list(items[doc % 12])
        for _ in range(draw.randrange(len(copy) // 3 + 1)):
            at = draw.randrange(len(copy))
            copy[at:at + draw.randrange(2)] = [draw.randrange(60, 99)] * draw.randrange(2)
        ahead = [draw.randrange(2, 99) for _ in range(draw.randrange(150))]
        texts[doc] = ahead + copy + ahead[:20]
    expected = set()
    for doc, text in texts.items():
        for item, words in items.items():
            matched = int(local_alignment(np.array([words], np.uint32), np.array([text], np.uint32))[0])
            if matched / len(words) >= 0.6 and (matched >= 8 or matched == len(words)):
                expected.add((doc, item, matched))
    docs = documents([(doc, " ".join(map(str, text))) for doc, text in texts.items()])
    table = spark.createDataFrame([(i, " ".join(map(str, w))) for i, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.matched) for r in contaminated(docs, table).collect()} == expected


def test_the_most_common_trigrams_are_no_seeds(spark):
    grams = spark.createDataFrame([(1, 0, 40, g) for g in [*range(37), 0]] + [(2, 0, 3, 0)],
                                  "item_id long, passage int, size long, gram long")
    counts = spark.createDataFrame([(g, 5000 - g if g < 10 else 3) for g in range(37)], "gram long, held long")
    found = decontamination._seeds(grams, counts, 100, 0.6).collect()
    # A copy of the 40 words shares 6 trigrams, so 5 places may go: both of trigram 0 and those of 1 to 3.
    assert {(r.gram, r.skipped) for r in found if r.item_id == 1} == {(g, 5) for g in range(4, 37)}
    assert {(r.gram, r.skipped) for r in found if r.item_id == 2} == {(0, 0)}
