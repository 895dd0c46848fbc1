"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of its letter trigrams, weighted by TF-IDF. Document
frequencies are counted over all training texts. Each language's vectors are clustered on
a bounded sample, so that a language with several kinds of text gets several centroids,
and a text takes the language of the centroid with the largest cosine. A text much further
from it than that cluster's own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.sampling import bounded_sample

BUCKETS = 1 << 13
UNDETERMINED = "und"
_BLOCK = 256  # texts whose vectors are held at once
_SLICE = 1 << 20  # characters counted at once
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def trigram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the text's letter trigrams; other ASCII characters count as spaces."""
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(text or ""), _SLICE):
        letters = np.frombuffer(text[at:at + _SLICE + 2].lower().encode("utf-32-le", "replace"), "<u4")
        letters = np.where(letters < 128, _ASCII[np.minimum(letters, 127)], letters)
        mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) \
            + letters[2:] * np.uint32(0xC2B2AE3D)
        counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) % BUCKETS, minlength=BUCKETS)
    return counts


def unit_vectors(texts: list, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without trigrams gives zeros."""
    found = np.stack([np.log1p(trigram_counts(t)) for t in texts]) * idf
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Per trigram bucket: the logarithm of documents over documents with it, from all ``docs``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(BUCKETS + 1, np.int64)
            for text in batch.column(0).to_pylist():
                seen[:-1] += trigram_counts(text) > 0
                seen[-1] += 1
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], ["bucket", "docs"])

    found = np.zeros(BUCKETS + 1)
    for r in docs.select("text").mapInArrow(counted, "bucket long, docs long").groupBy("bucket").sum("docs").collect():
        found[r[0]] = r[1]
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32)


def clusters(vectors: np.ndarray, wanted: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(centroids, reach) of unit vectors by spherical k-means.

    Every second vector makes the centroids, the first of them vectors far from those chosen
    before. ``reach`` comes from the other half: the cosine five standard deviations below the
    mean of those nearest to a centroid, or the least one elsewhere if there are under two.
    """
    vectors, others = vectors[::2], vectors[1::2]
    centres = vectors[:1]
    while len(centres) < min(wanted, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        centres = sums[np.linalg.norm(sums, axis=1) > 0]
        centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    near = others @ centres.T
    own = [near[near.argmax(axis=1) == k, k] for k in range(len(centres))]
    reach = [c.mean() - 5 * c.std() if len(c) > 1 else np.nan for c in own]
    return centres, np.nan_to_num(reach, nan=np.nanmin([*reach, 1.0]))


class LanguageModel:
    """Centroids with their languages, and the trigram weights they were made with."""

    def __init__(self, idf: np.ndarray, languages: list[str], centroids: np.ndarray, reach: np.ndarray):
        self.idf, self.languages, self.centroids, self.reach = idf, languages, centroids, reach

    @classmethod
    def fit(cls, docs: DataFrame, per_language: int = 1000, centroids: int = 4) -> LanguageModel:
        """Learn from (doc_id, text, lang); rows without text or lang are left out.

        Frequencies come from all rows, centroids from about ``per_language`` of each language.
        """
        docs = docs.where("text IS NOT NULL AND lang IS NOT NULL AND text != ''")
        idf = inverse_frequencies(docs)

        def weighted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, _BLOCK):
                    part = batch.slice(at, _BLOCK)
                    vectors = [v.tobytes() for v in unit_vectors(part.column(2).to_pylist(), idf)]
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(vectors, pa.binary())],
                                                     ["doc_id", "lang", "vector"])

        def fitted(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "vector"])
            vectors = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), -1)
            vectors = vectors[vectors.any(axis=1)]
            if not len(vectors):
                return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
            found, reach = clusters(vectors, centroids)
            return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tobytes() for c in found], "reach": reach})

        sample = bounded_sample(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text"), per_language, by="lang")
        rows = (sample.select("doc_id", "lang", "text")
                .mapInArrow(weighted, "doc_id long, lang string, vector binary")  # of one size, however long the texts
                .groupBy("lang").applyInPandas(fitted, "lang string, centroid binary, reach double")
                .orderBy("lang", "centroid").collect())
        centres = np.array([np.frombuffer(r["centroid"], np.float32) for r in rows], np.float32)
        return cls(idf, [r["lang"] for r in rows], centres.reshape(-1, BUCKETS), np.array([r["reach"] for r in rows]))

    def predict(self, docs: DataFrame) -> DataFrame:
        """(doc_id, lang, score, accepted) of every row of ``docs`` (doc_id, text).

        ``score`` is the cosine with the nearest centroid, 0 to 1. ``accepted`` is false for
        texts beyond that centroid's reach. Texts that are null or hold no letter, and all
        texts if the model has no language, are ``und`` with score 0 and not accepted.
        """
        idf, languages, centroids, reach = self.idf, self.languages, self.centroids.T.copy(), self.reach

        def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, _BLOCK):
                    part = batch.slice(at, _BLOCK)
                    texts = part.column(1).to_pylist()
                    known = np.array([bool(languages) and any(map(str.isalpha, t or "")) for t in texts])
                    near = unit_vectors(texts, idf) @ centroids if languages else np.zeros((len(texts), 1))
                    best = near.argmax(axis=1)
                    score = np.where(known, np.clip(near[np.arange(len(texts)), best].astype(float), 0, 1), 0.0)
                    names = [languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                    accepted = known & (score >= reach[best]) if languages else known
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                        ["doc_id", "lang", "score", "accepted"])

        return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(named, "doc_id long, lang string, score double, accepted boolean"))
