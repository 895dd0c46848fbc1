"""Language, toxicity and quality: accuracy on texts that the models never saw.

All texts are made up of random syllables and placeholder words.
"""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from keelson.llm import language, quality
from keelson.llm.language import LanguageModel
from keelson.llm.quality import QualityModel, document_quality, keep_good
from keelson.llm.toxicity import ToxicityModel
from keelson.llm.words import hashed_words

SYLLABLES = {"xa": ["ba", "lo", "mi", "re", "tu"], "xb": ["schk", "tzen", "grü", "pf", "ung"]}


def prose(draw: random.Random, lang: str = "xa", sentences: int = 5) -> str:
    words = ["".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(8 * sentences)]
    return " ".join(" ".join(words[i:i + 8]) + "." for i in range(0, len(words), 8))


def test_language_of_unseen_texts(documents):
    draw = random.Random(1)
    rows = [(i, prose(draw, lang), lang, "s", 1) for i in range(200) for lang in [draw.choice(["xa", "xb"])]]
    model = LanguageModel.fit(documents([*rows[:100], (900, None, "xa", "s", 1), (901, "", "xb", "s", 1), (902, "?", None, "s", 1)]))
    odd = [(300, None), (301, ""), (302, "12 !?"), (303, "балалайка поёт"), (304, prose(draw) * 5000), (304, "ba")]
    out = {r.doc_id: r for r in model.predict(documents([*rows[100:], *odd])).collect()}
    assert sum(not out[r[0]].accepted for r in rows[100:]) < 5
    assert sum(out[r[0]].lang == r[2] for r in rows[100:]) == 100
    assert [out[i].lang for i in (300, 301, 302)] == ["und"] * 3
    assert not out[303].accepted and all(0 <= r.score <= 1 for r in out.values())


def test_language_without_training_texts(documents):
    model = LanguageModel.fit(documents([]))
    assert [r.lang for r in model.predict(documents([(1, "words")])).collect()] == ["und"]


def test_toxic_sentences_are_found(documents, spark):
    draw = random.Random(2)
    rows, labels = [], {}
    for i in range(900):
        text, toxic = prose(draw), int(draw.random() < 0.2)
        if toxic:  # placeholder insults
            parts = text.split(". ")
            parts.insert(draw.randrange(len(parts)), f"you {draw.choice(['grobnix', 'flurbo'])} there")
            text = ". ".join(parts)
        rows.append((i, text))
        labels[i] = toxic
    model = ToxicityModel.fit(documents(rows[:600]), spark.createDataFrame(
        [*labels.items(), (5000, 1), (None, 1)], "doc_id long, toxic int"))
    odd = [(2000, None), (2001, ""), (2002, "Grobnix!"), (2003, prose(draw) * 3000)]
    out = {r.doc_id: r for r in model.score(documents([*rows[600:], *odd])).collect()}
    assert all((out[i].score >= 0.5) == labels[i] for i in range(600, 900))
    assert all(any("grobnix" in s or "flurbo" in s for s in out[i].sentences) == labels[i] for i in range(600, 900))
    assert all(len(out[i].sentences) <= 1 for i in range(600, 900))
    assert [out[i].score >= 0.5 for i in (2000, 2001, 2002, 2003)] == [False, False, True, False]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, None)]])
def test_toxicity_without_both_labels(documents, spark, labels):
    model = ToxicityModel.fit(documents([(1, "a b"), (2, "c")]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    out = model.score(documents([(1, "a b"), (3, None)])).collect()
    assert len(out) == 2 and all(0 <= r.score < 0.5 for r in out)


def test_quality_drops_junk_and_keeps_clean_documents(documents, spark):
    draw = random.Random(3)
    rows, labels = [], {}
    for i in range(800):
        good, text = int(draw.random() < 0.8), prose(draw, sentences=draw.randrange(3, 12))
        if not good:
            text = draw.choice([text.upper().replace(" ", "!! "), (text[:60] + " ") * 9, text.replace(" ", " | ")])
        rows.append((i, text, draw.choice(["xa", None]), draw.choice(["s1", "s2", None]), len(text), "x"))
        labels[i] = good
    odd = [(None, "text", None, None, None, "x"), (900, None, None, None, None, "x"), (901, "", "xa", "s1", 0, "x"),
           (902, prose(draw) * 3000, "xa", "s1", 1, "x")]
    docs = documents([*rows, *odd], ", quality string")
    known = spark.createDataFrame([*list(labels.items())[:400], (901, None)], "doc_id long, quality int")
    kept = keep_good(docs, known)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and None in ids
    wrong = [i for i in range(400, 800) if (i in ids) != labels[i]]
    assert len(wrong) <= 8 and np.mean([labels[i] for i in wrong] or [0]) <= 1
    assert keep_good(docs, known.limit(0)).count() == docs.count()
    assert [r.quality for r in document_quality(docs, known.limit(0)).collect()] == [0.5] * docs.count()
    model = QualityModel.fit(docs, known)
    assert model.score(documents([])).count() == 0


def plain_trigrams(text: str) -> dict[int, int]:
    letters = [ord(c) if ord(c) > 127 or c.isalpha() else 32 for c in text.lower()]
    counts: dict[int, int] = {}
    for a, b, c in zip(letters, letters[1:], letters[2:]):
        mixed = (a * 0x9E3779B1 + b * 0x85EBCA77 + c * 0xC2B2AE3D) % 2**32
        bucket = (mixed ^ mixed >> 15) % language.BUCKETS
        counts[bucket] = counts.get(bucket, 0) + 1
    return counts


def test_language_is_that_of_the_largest_plain_cosine(documents):
    draw = random.Random(4)
    rows = [(i, prose(draw, lang), lang, "s", 1) for i in range(60) for lang in [draw.choice(["xa", "xb"])]]
    model = LanguageModel.fit(documents(rows))
    frequency = np.zeros(language.BUCKETS)
    for r in rows:
        frequency[list(plain_trigrams(r[1]))] += 1
    texts = {i: f"{prose(draw, 'xa', 1)} {prose(draw, 'xb', draw.randrange(1, 4))}" for i in range(20)}
    for r in model.predict(documents(list(texts.items()))).collect():
        weights = {b: math.log(1 + n) * math.log(61 / (frequency[b] + 1)) for b, n in plain_trigrams(texts[r.doc_id]).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        cosines = [sum(w * float(c[b]) for b, w in weights.items()) / length for c in model.centroids]
        assert r.score == pytest.approx(max(cosines), abs=1e-4)
        assert r.lang == model.languages[cosines.index(max(cosines))]


def test_toxicity_is_a_plain_noisy_or_of_sentences(documents):
    known = {"grobnix": 3.0, "flurbo": 1.5, "dunk": -0.5}  # placeholder insults
    hashes = {int(hashed_words(w.encode())[0][0]): w for w in known}
    vocabulary = np.sort(np.array(list(hashes), np.uint64))
    model = ToxicityModel(vocabulary, np.array([known[hashes[int(h)]] for h in vocabulary]), -2.0, 0.05)
    draw = random.Random(6)
    texts = {i: "".join(draw.choice(["grobnix ", "Flurbo ", "dunk ", "word ", "other, ", "end. ", "end! ", "\n"]) for _ in range(25))
             for i in range(40)}
    for r in model.score(documents(list(texts.items()))).collect():
        clean = 0.95
        for sentence in re.split(r"[.!?\n]", texts[r.doc_id].lower()):
            words = set(re.findall(r"\w+", sentence)) & set(known)
            if words:
                clean *= 1 - 1 / (1 + math.exp(2.0 - sum(known[w] for w in words)))
        assert r.score == pytest.approx(1 - clean)


def test_quality_measures_equal_plain_counts():
    text = "The cat, the cat THE end!! 12 | x\nthe cat the"
    words = re.findall(r"[a-z0-9]+", text.lower())
    phrases = list(zip(words, words[1:], words[2:]))
    found = dict(zip(quality.CONTENT + quality.METADATA, quality.measures(text.encode())))
    assert found["repeated_phrases"] == pytest.approx(1 - len(set(phrases)) / len(phrases))
    assert found["repeated_neighbours"] == sum(a == b for a, b in zip(words, words[1:])) / len(words)
    assert found["top_word"] == max(map(words.count, words)) / len(words)
    assert found["upper_case"] == pytest.approx(sum(map(str.isupper, text)) / len(text))
    assert found["exclamations"] == pytest.approx(2 / len(text))
    assert found["digits"] == pytest.approx(2 / len(text))
