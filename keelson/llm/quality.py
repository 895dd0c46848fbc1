"""Quality classification by co-training two views of a document.

The text-content view sees how words and phrases are used: repetition, variety, length.
The page-metadata view sees how the page is made up: its length, lines, letter case, symbols,
language and source. Each view trains its own classifier. Over several rounds each labels
the unlabelled documents it is surest of for the other to learn from. At the end both are
calibrated on labelled documents that neither was trained on, and their log odds combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.sampling import bounded_sample
from keelson.llm.words import hashed_words, ngrams

CONTENT = ["repeated_phrases", "repeated_neighbours", "distinct_words", "top_word", "word_length"]
METADATA = ["length", "line_length", "upper_case", "exclamations", "bars", "digits", "other_symbols"]
CATEGORIES = 16  # bins that languages and sources are hashed to
BINS = 12
_KINDS = np.zeros(256, np.int64)  # of bytes: 1 upper case, 2 ! or ?, 3 bars and markup, 4 digits, 5 other symbols
for _kind, _characters in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b"|<>{}[]#*=_\\", b"0123456789",
                                     b"\"$%&'()+-/:;@^`~"], 1):
    _KINDS[list(_characters)] = _kind


def measures(text: bytes) -> list[float]:
    """The text's ``CONTENT`` and numeric ``METADATA`` measures, as shares of words or bytes."""
    words, _ = hashed_words(text)
    n, size = max(len(words), 1), max(len(text), 1)
    _, counts = np.unique(words, return_counts=True)
    phrases = ngrams(words, 3)
    shares = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=6) / size
    return [1 - len(np.unique(phrases)) / max(len(phrases), 1),
            float(np.count_nonzero(words[1:] == words[:-1])) / n,
            len(counts) / n**0.8,  # variety falls as a text grows
            float(counts.max(initial=0)) / n, size / n,
            float(np.log1p(len(text))), float(np.log1p(size / (text.count(b"\n") + 1))), *shares[1:].tolist()]


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, categories) of (doc_id, text, lang, source); null texts count as empty."""

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [[zlib.crc32((v or "").encode()) % CATEGORIES for v in batch.column(c).to_pylist()] for c in (2, 3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([measures(t or b"") for t in batch.column(1).to_pylist()], pa.list_(pa.float64())),
                 pa.array(list(zip(*names)), pa.list_(pa.int64()))], ["doc_id", "measures", "categories"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    return rows.mapInArrow(measured, "doc_id long, measures array<double>, categories array<long>")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, decay: float, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], decay)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def _log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


class QualityModel:
    """Two calibrated views and their combination; scores are probabilities of good quality."""

    def __init__(self, edges: list[np.ndarray], views: list[np.ndarray], combination: np.ndarray):
        self.edges, self.views, self.combination = edges, views, combination

    @staticmethod
    def _inputs(measures: np.ndarray, categories: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        """Both views' inputs: each measure as its bin, one column per bin."""
        def columns(values: np.ndarray, bins: int) -> np.ndarray:
            return np.eye(bins)[values]

        binned = [columns(np.searchsorted(e, measures[:, i]), BINS + 1) for i, e in enumerate(edges)]
        return [np.hstack(binned[:len(CONTENT)]),
                np.hstack(binned[len(CONTENT):] + [columns(categories[:, i], CATEGORIES) for i in range(2)])]

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample: int = 20_000, rounds: int = 5,
            share: float = 0.1) -> QualityModel | None:
        """Learn from documents and labels (doc_id, quality 0 or 1).

        At most about ``sample`` labelled and as many unlabelled documents are used, of which
        only the measures reach the driver. In each round a view passes on the ``share`` of
        unlabelled documents it is surest of, good and bad in the labels' proportion. Returns
        None if the labels do not hold at least ten documents of either kind.
        """
        docs = docs.select("doc_id", "text", "lang", "source")
        labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
        chosen = bounded_sample(labels, sample)
        known = described(docs.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id").toPandas()
        known = known.sort_values("doc_id", ignore_index=True)
        y = known["quality"].to_numpy() == 1
        if min(y.sum(), (~y).sum()) < 10:
            return None
        rest = described(bounded_sample(docs, sample).join(labels, "doc_id", "left_anti")).toPandas()
        rest = rest.sort_values("doc_id", ignore_index=True)
        numbers = [np.array(d["measures"].to_list()).reshape(-1, len(CONTENT + METADATA)) for d in (known, rest)]
        names = [np.array(d["categories"].to_list(), np.int64).reshape(-1, 2) for d in (known, rest)]
        everything = np.vstack(numbers)
        # Bins are finer at both ends, where unusual pages are.
        points = np.array([0.01, 0.03, 0.07, 0.12, 0.2, 0.35, 0.65, 0.8, 0.88, 0.93, 0.97, 0.99])
        edges = [np.quantile(everything[:, i], points) for i in range(everything.shape[1])]
        labelled, pool = (cls._inputs(a, b, edges) for a, b in zip(numbers, names))

        training = np.arange(len(y)) % 4 != 0  # the others calibrate
        given = [np.full(len(rest), -1) for _ in range(2)]  # labels each view got from the other
        for _ in range(rounds + 1):
            views = [_logistic(np.vstack([labelled[v][training], pool[v][given[v] >= 0]]),
                               np.concatenate([y[training], given[v][given[v] >= 0]]), decay=1.0) for v in range(2)]
            for v in range(2):
                other, odds = given[1 - v], _log_odds(pool[v], views[v])
                order = np.argsort(odds)
                order = order[other[order] < 0]
                bad = round(len(rest) * share * (1 - y.mean()))
                good = round(len(rest) * share * y.mean())
                sure_bad, sure_good = order[:bad], order[len(order) - min(good, len(order)):]
                other[sure_bad[odds[sure_bad] < -2]] = 0
                other[sure_good[odds[sure_good] > 2]] = 1
        odds = np.column_stack([_log_odds(labelled[v][~training], views[v]) for v in range(2)])
        scales = [_logistic(odds[:, [v]], y[~training], decay=0.1) for v in range(2)]
        views = [np.append(w[:-1] * s[0], w[-1] * s[0] + s[1]) for w, s in zip(views, scales)]
        odds = np.column_stack([_log_odds(labelled[v][~training], views[v]) for v in range(2)])
        return cls(edges, views, _logistic(odds, y[~training], decay=0.1))

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, quality, content_quality, metadata_quality) of every row of ``docs``.

        All three are probabilities. Null, empty and blank texts are scored like any other.
        """
        edges, views, combination, inputs = self.edges, self.views, self.combination, self._inputs

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                names = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
                odds = np.column_stack([_log_odds(x, w) for x, w in zip(inputs(numbers, names, edges), views)])
                columns = [_log_odds(odds, combination), odds[:, 0], odds[:, 1]]
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(_sigmoid(c)) for c in columns]],
                                                 ["doc_id", "quality", "content_quality", "metadata_quality"])

        return described(docs).mapInArrow(
            scored, "doc_id long, quality double, content_quality double, metadata_quality double")


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, quality, content_quality, metadata_quality) of every row of ``docs``.

    All three are 0.5 if the labels cannot teach a model.
    """
    model = QualityModel.fit(docs, labels)
    if model:
        return model.score(docs)
    unknown = [F.lit(0.5).alias(name) for name in ("quality", "content_quality", "metadata_quality")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *unknown)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``least``, with all their columns.

    Rows without doc_id stay, and so do all rows if the labels cannot teach a model.
    """
    model = QualityModel.fit(docs, labels)
    if model is None:
        return docs
    bad = model.score(docs).where(F.col("quality") < least).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")
