"""Fingerprints against plain entropies, and how alike those of edited texts are. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from keelson.llm import fingerprints as prints

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdefghijklmnoprstuvwé", k=DRAW.randint(2, 9))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts():
    return {1: prose(400), 2: prose(3), 3: "short", 4: None, 5: "", 6: "=" * 500, 7: prose(30_000), 8: "one two " * 50}


@pytest.fixture(scope="module")
def ranks(spark, documents, texts):
    return prints.learned_ranks(documents(list(texts.items())).repartition(3))


def plain_entropy(window: bytes) -> float:
    shares = [n / len(window) for n in Counter(window).values()]
    return -sum(p * log2(p) for p in shares) / log2(len(window)) * (prints.LEVELS - 1)


def test_entropies_equal_those_of_single_windows(texts):
    data = texts[1].encode() + b"aaaaaaaaaaaaaaaaaaaabababababababab"
    found = prints.entropies(np.frombuffer(data, np.uint8))
    wanted = [plain_entropy(data[i:i + prints.WINDOW]) for i in range(len(data) - prints.WINDOW + 1)]
    assert np.abs(found - wanted).max() < 1.1


def test_ranks_follow_the_counts_of_all_windows(ranks, texts):
    seen = np.zeros(prints.LEVELS)
    for text in texts.values():
        data = np.frombuffer((text or "").encode(), np.uint8)
        if len(data):
            padded = np.append(data, np.zeros(max(0, prints.WINDOW - len(data)), np.uint8))
            seen += np.bincount(prints.entropies(padded), minlength=prints.LEVELS)
    assert (ranks == prints.ranked(seen)).all()


def test_features_are_the_rarest_windows_around(ranks, texts):
    text = texts[7].encode()
    levels = prints.entropies(np.frombuffer(text, np.uint8))
    rank, reach = ranks[levels].astype(int), prints.REACH
    wanted = sum(rank[i] < rank[max(0, i - reach):i].min(initial=prints.LEVELS) and rank[i] <= rank[i:i + reach + 1].min()
                 for i in range(len(rank)))
    assert len(prints.features(prints._Texts([text]), ranks)[0]) == wanted


def test_a_fingerprint_does_not_depend_on_other_texts(ranks, texts):
    given = [(t or "").encode() for t in texts.values()]
    assert prints.fingerprints(given, ranks) == [prints.fingerprints([t], ranks)[0] for t in given]


def test_likeness_of_edited_and_other_texts(spark, ranks, texts):
    passage = texts[1]
    pairs = {"equal": (passage, passage, 1.0, 1.0), "quarter replaced": (passage, passage[:len(passage) * 3 // 4] + prose(100), 0.6, 0.9),
             "moved": (passage, prose(100) + passage, 0.6, 1.0), "other": (passage, prose(400), 0.0, 0.1),
             "long": (texts[7], texts[7][5000:] + prose(500), 0.6, 1.0), "one empty": (passage, "", 0.0, 0.0),
             "both empty": (None, "", 1.0, 1.0)}
    rows = spark.createDataFrame([(name, a, b) for name, (a, b, _, _) in pairs.items()], "fingerprint string, a string, b string")
    found = prints.with_fingerprints(rows, ranks, {"a": "first", "b": "second"})
    for name, near, back in found.select("fingerprint", prints.likeness("first", "second"), prints.likeness("second", "first")).collect():
        assert pairs[name][2] <= near <= pairs[name][3], (name, near)
        assert near == pytest.approx(back)


def test_no_documents(spark, documents):
    docs = documents([])
    ranks = prints.learned_ranks(docs)
    assert prints.with_fingerprints(docs, ranks, {"text": "fingerprint"}).count() == 0
