"""Toxicity by multiple-instance learning: labels on documents, scores on sentences.

A document is toxic if any of its sentences is, so sentence probabilities combine by
noisy-or: P = 1 - (1 - background) * product(1 - p(sentence)). Only documents carry labels.
Fitting the combined probability to them teaches the sentence scorer which sentences
offend, and applying the scorer locates them.

Words enter the scorer if, over the training documents, they are far more frequent in
toxic ones than chance allows. A sentence without such a word is not toxic, however many
of them a long document has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.sampling import in_share
from keelson.llm.words import hashed_words
from keelson.session import run_dir
from keelson.sources.store import materialize

LEAST_Z = 5.0  # standard errors between a word's shares in toxic and other documents
LEAST_SHARE = 0.002  # of toxic documents that have the word
MOST_WORDS = 5000
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, sentence number of each word, byte positions where sentences start)."""
    words, at = hashed_words(text)
    ends = np.flatnonzero(_ENDS[np.frombuffer(text, np.uint8)])
    return words, np.searchsorted(ends, at), np.concatenate([[0], ends + 1])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many documents (text, toxic) of either label a word occurs.

    Word 0 counts the documents themselves.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                labels = part.column(1).to_numpy() == 1
                found = [np.append(np.unique(hashed_words(t)[0]), np.uint64(0)) for t in part.column(0).to_pylist()]
                words, place = np.unique(np.concatenate(found), return_inverse=True)
                toxic = np.bincount(place, np.repeat(labels, [len(f) for f in found]), len(words))
                total = np.bincount(place, minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(toxic.astype(np.int64)), pa.array(total - toxic.astype(np.int64))],
                    ["word", "toxic", "clean"])

    return (docs.select(F.col("text").cast("binary"), F.col("toxic").cast("int"))
            .mapInArrow(counted, "word long, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def telling_words(counts: DataFrame) -> np.ndarray:
    """Hashes, in order, of up to ``MOST_WORDS`` words that mark toxic documents."""
    total = counts.where("word = 0").first()
    if not total or not total["toxic"] or not total["clean"]:
        return np.empty(0, np.uint64)
    a, b = float(total["toxic"]), float(total["clean"])
    pooled = (F.col("toxic") + F.col("clean")) / (a + b)
    z = (F.col("toxic") / a - F.col("clean") / b) / F.sqrt(pooled * (1 - pooled) * (1 / a + 1 / b))
    chosen = (counts.where((F.col("toxic") >= max(2.0, LEAST_SHARE * a)) & (pooled < 1)).withColumn("z", z)
              .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "word").limit(MOST_WORDS).collect())
    return np.sort(np.array([r["word"] for r in chosen], np.int64).view(np.uint64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def known_words(text: bytes, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary place, sentence) of each different known word per sentence; sentence starts."""
    words, sentence, starts = sentence_words(text)
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[place] == words)
    pairs = np.unique(np.stack([sentence[hit], place[hit]]), axis=1)
    return pairs[1], pairs[0], starts


class ToxicityModel:
    """Weights of the telling words, the sentence bias and the background probability."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, bias: float, background: float):
        self.vocabulary, self.weights, self.bias, self.background = vocabulary, weights, bias, background

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample: int = 30_000) -> ToxicityModel:
        """Learn from documents (doc_id, text) and labels (doc_id, toxic 0 or 1).

        About ``sample`` labelled documents are used, all if there are fewer; those without text
        or label are left out. Only their telling words reach the driver. Without documents of
        both labels, or without telling words, every text gets the share of toxic documents.
        """
        labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
        chosen = in_share(sample / max(1, labels.count()))  # on both sides, so few texts are shuffled
        docs = materialize(docs.where(chosen & F.col("text").isNotNull()).select("doc_id", "text")
                           .join(labels.where(chosen), "doc_id"), run_dir(docs.sparkSession, "toxicity_sample"))
        vocabulary = telling_words(word_counts(docs))
        if not len(vocabulary):
            share = docs.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
            return cls(np.zeros(1, np.uint64), np.zeros(1), -30.0, min(share or 0.0, 0.499))

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [known_words(t, vocabulary)[:2] for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                     pa.array([r[1] for r in rows], pa.list_(pa.int64())), batch.column(2)],
                    ["doc_id", "places", "sentences", "toxic"])

        known = materialize(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.col("toxic").cast("int"))
            .mapInArrow(found, "doc_id long, places array<long>, sentences array<long>, toxic int"),
            run_dir(docs.sparkSession, "toxicity_words"))
        rows = known.where("size(places) > 0").toPandas().sort_values("doc_id", ignore_index=True)
        others = {r["toxic"]: r["count"] for r in known.where("size(places) = 0").groupBy("toxic").count().collect()}
        sizes = rows["places"].map(len).to_numpy()
        places, inside = np.concatenate(rows["places"].to_list()), np.concatenate(rows["sentences"].to_list())
        doc = np.repeat(np.arange(len(rows)), sizes)
        _, first, sentence = np.unique(np.stack([doc, inside]), axis=1, return_index=True, return_inverse=True)
        toxic = np.concatenate([rows["toxic"].to_numpy() == 1, *[np.full(n, label == 1) for label, n in others.items()]])
        weights, bias, background = _fit_noisy_or(places.astype(np.int64), sentence.ravel(), doc[first], toxic,
                                                  len(vocabulary))
        return cls(vocabulary, weights, bias, background)

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score, sentences) of every row of ``docs`` (doc_id, text).

        ``score`` is the probability that the document is toxic; null and empty texts get the
        background probability. ``sentences`` lists the offending sentences, those more likely
        toxic than not.
        """
        vocabulary, weights, bias, background = self.vocabulary, self.weights, self.bias, self.background

        def scored(text: bytes | None) -> tuple[float, list[str]]:
            place, sentence, starts = known_words(text or b"", vocabulary)
            if not len(place):
                return background, []
            chosen, row = np.unique(sentence, return_inverse=True)
            p = _sigmoid(bias + np.bincount(row, weights[place]))
            stops = np.append(starts, len(text))[chosen + 1]
            return float(1 - (1 - background) * np.prod(1 - p)), [
                text[a:b].decode(errors="replace").strip() for a, b, x in zip(starts[chosen], stops, p) if x >= 0.5]

        def located(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [scored(t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([r[0] for r in rows], pa.float64()),
                     pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["doc_id", "score", "sentences"])

        return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                .mapInArrow(located, "doc_id long, score double, sentences array<string>"))


def _fit_noisy_or(place: np.ndarray, sentence: np.ndarray, doc: np.ndarray, toxic: np.ndarray,
                  words: int, steps: int = 400, rate: float = 0.05, decay: float = 1e-3):
    """Maximise the documents' likelihood by Adam; returns (weights, bias, background).

    ``place`` and ``sentence`` give the known words of each sentence, ``doc`` each
    sentence's document, and ``toxic`` the labels.
    """
    x = np.concatenate([np.full(words, 2.0), [-1.0, -4.0]])  # word weights, bias, background
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        p = _sigmoid(x[-2] + np.bincount(sentence, x[place], len(doc)))
        base = _sigmoid(x[-1])
        clean = (1 - base) * np.exp(np.bincount(doc, np.log(np.maximum(1 - p, 1e-12)), len(toxic)))
        # d(log likelihood) / d(log clean): -clean / (1 - clean) for toxic documents, 1 for others
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0)
        by_sentence = pull[doc] * p
        slope = np.concatenate([np.bincount(place, by_sentence[sentence], words),
                                [by_sentence.sum(), pull.sum() * base]]) / len(toxic)
        slope[:words] -= decay / words * x[:words]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return x[:words], float(x[-2]), float(min(_sigmoid(x[-1]), 0.499))
