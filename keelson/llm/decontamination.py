"""Benchmark decontamination: shared word trigrams and Smith-Waterman alignment.

Test items and documents are compared as sequences of words, without case or punctuation.
Documents meet items by a join on the items' word trigrams. A copy shares a known number of
trigrams with its item, so the most common ones, up to one less than that number, need not be
looked up: phrases that many documents hold are no seeds. The shared trigrams bound the
alignment score, and every region that can still reach the least score is aligned with the
item. So edited copies are found as well as exact ones, however many other copies there are.

Both scans of the corpus first ask a bitmap of fixed size which trigrams or documents can
matter, so that only a small part of them is joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.words import hashed_words, ngrams
from keelson.session import run_dir
from keelson.sources.store import materialize

SEED_WORDS = 3
PASSAGE = 128  # words; longer items are searched as overlapping passages of this length
LEAST_WORDS = 8  # that must align, in passages at least this long
COMMON = 1e-3  # share of all documents from which a trigram is left out where it can be
BITMAP_BITS = 1 << 24
_ALIGNED = 256  # pairs aligned at once


def _words(text: bytes) -> np.ndarray:
    """The text's words as 32-bit hashes."""
    return (hashed_words(text)[0] >> np.uint64(32)).astype(np.uint32)


def _grams(words: np.ndarray) -> np.ndarray:
    """The trigrams; one or two words are a seed as a whole."""
    return ngrams(words.astype(np.uint64), min(SEED_WORDS, max(1, len(words))))


def passages(items: DataFrame) -> DataFrame:
    """(item_id, passage, words, grams) of test items (item_id, text).

    Items without words return nothing.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _words(text or b"")
                for k, at in enumerate(range(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2)):
                    part = words[at:at + PASSAGE]
                    if len(part):
                        rows.append((item, k, part.tobytes(), _grams(part).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in
                 enumerate([pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())])],
                ["item_id", "passage", "words", "grams"])

    return (items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(cut, "item_id long, passage int, words binary, grams array<long>"))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit per hashed ``key``; at most ``BITMAP_BITS`` bits reach the driver."""
    place = F.pmod("key", F.lit(BITMAP_BITS)) + 1  # Spark's bitmaps count from 1
    found = np.zeros(BITMAP_BITS // 8, np.uint8)
    for r in (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()):
        found[(r["part"] - 1) * 4096:r["part"] * 4096] |= np.frombuffer(r["bits"], np.uint8)
    return found


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places of the 64-bit ``keys`` that the bitmap may hold."""
    bit = keys.view(np.uint64) % np.uint64(BITMAP_BITS)
    return np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)


def _scan(docs: DataFrame, rows: Callable, schema: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """``rows(doc_id, words)`` of each document, or of those whose doc_id the bitmap may hold."""

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if bitmap is not None:
                batch = batch.take(pa.array(_marked(bitmap, batch.column(0).fill_null(0).to_numpy())))
            found = [rows(doc, _words(text or b""))
                     for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            if found:
                yield pa.RecordBatch.from_pydict({name: pa.concat_arrays([f[name] for f in found]) for name in found[0]})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(scanned, schema))


def _last_region(words: np.ndarray, stride: int) -> int:
    """Number of the last region: each is two strides long and starts one after the region before."""
    return max(0, (len(words) - 1) // stride - 1)


def _enough(matched: Column, size: Column, least: float) -> Column:
    """Whether an alignment score makes a copy of an item or passage of ``size`` words."""
    return (matched / size >= least) & ((matched >= LEAST_WORDS) | (matched == size))


def candidates(docs: DataFrame, parts: DataFrame, stride: int, least: float) -> DataFrame:
    """(doc_id, region, item_id, passage) of all regions of ``docs`` that may hold a copy.

    An alignment of m matches and e edits has at most e + 1 unbroken runs, so its words share
    at least m - 2 (e + 1) trigrams. Its score m - e is therefore at most half of the item's
    words plus the shared trigrams plus 2. Trigrams that are not looked up count as shared.
    """
    spark = docs.sparkSession
    grams = parts.select("item_id", "passage", (F.length("words") / 4).cast("long").alias("size"), F.explode("grams").alias("gram"))
    bitmap = _bitmap(grams.select(F.col("gram").alias("key")))

    def shared(doc, words):
        grams = _grams(words).view(np.int64)
        places = _marked(bitmap, grams)
        last = _last_region(words, stride)
        found = {pair for back in (0, 1) for pair in
                 zip(grams[places].tolist(), np.clip(places // stride - back, 0, last).tolist())}
        return {"gram": pa.array([g for g, _ in found], pa.int64()), "doc_id": pa.array([doc] * len(found), pa.int64()),
                "region": pa.array([r for _, r in found], pa.int64())}

    found = materialize(_scan(docs, shared, "gram long, doc_id long, region long"), run_dir(spark, "benchmark_seeds"))
    seeds = _seeds(grams, found.groupBy("gram").agg(F.count(F.lit(1)).alias("held")), COMMON * docs.count(), least)
    most = F.least("size", F.floor((F.col("size") + F.col("skipped") + F.count(F.lit(1)) + 2) / 2))
    return (found.join(seeds, "gram").groupBy("doc_id", "region", "item_id", "passage", "size", "skipped")
            .agg(most.alias("most")).where(_enough(F.col("most"), F.col("size"), least))
            .select("doc_id", "region", "item_id", "passage"))


def _seeds(grams: DataFrame, counts: DataFrame, common: float, least: float) -> DataFrame:
    """``grams`` to look up, with the number ``skipped`` of their passage.

    A copy must score at least s of n words, so it shares at least 2 s - n - 2 trigrams. One
    less may be skipped: the most frequent ones, if over ``common`` regions hold them.
    """
    score = F.greatest(F.ceil(F.col("size") * least - 1e-9), F.least(F.lit(LEAST_WORDS), "size"))
    passage = Window.partitionBy("item_id", "passage")
    places = F.count(F.lit(1)).over(passage.orderBy(F.desc("held"), "gram"))  # of this trigram and more frequent ones
    skip = (F.col("held") > common) & (places <= 2 * score - F.col("size") - 3)
    return (grams.join(counts, "gram").withColumn("skip", skip)
            .withColumn("skipped", F.count_if("skip").over(passage)).where("NOT skip").drop("skip", "held"))


def local_alignment(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of word sequences: +1 per match, -1 per change or gap.

    Row k aligns ``items[k]`` with ``texts[k]``. Rows are padded with 0 and 1, which match
    nothing. The best gap inside a text row is a running maximum, so whole rows are filled
    at once.
    """
    slope = np.arange(texts.shape[1] + 1, dtype=np.int16)
    above = np.zeros((len(texts), texts.shape[1] + 1), np.int16)
    best = np.zeros(len(texts), np.int16)
    for k in range(items.shape[1]):
        row = np.zeros_like(above)
        step = np.where(texts == items[:, k:k + 1], np.int16(1), np.int16(-1))
        np.maximum(above[:, :-1] + step, above[:, 1:] - 1, out=row[:, 1:])
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        np.maximum(best, above.max(axis=1), out=best)
    return best


def _padded(rows: list[bytes], filler: int) -> np.ndarray:
    found = np.full((len(rows), max(map(len, rows)) // 4), filler, np.uint32)
    for k, row in enumerate(rows):
        words = np.frombuffer(row, np.uint32)
        found[k, :len(words)] = np.where(words < 2, 2, words)
    return found


def _aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ALIGNED):
            part = batch.slice(at, _ALIGNED)
            items, texts = part.column(2).to_pylist(), part.column(3).to_pylist()
            matched = local_alignment(_padded(items, 0), _padded(texts, 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(matched), pa.array([len(i) // 4 for i in items], pa.int64())],
                ["doc_id", "item_id", "matched", "size"])


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, matched) for every document that holds a copy of a test item.

    ``score`` is the best alignment over the length of the item or, for items of over
    ``PASSAGE`` words, of one of its passages: 1 for an exact copy. Copies score at least
    ``least``, with at least ``LEAST_WORDS`` words or the whole item aligned. With ``least``
    over 4/7 every copy is found; below, those without three words in a row of the item are
    not. Items of one or two words are found only as whole texts. Null and empty texts match nothing. Rows repeating a doc_id count as one document.
    """
    spark = docs.sparkSession
    parts = materialize(passages(items), run_dir(spark, "benchmark_passages"))
    longest = (parts.agg(F.max(F.length("words"))).first()[0] or 0) // 4
    stride = int((2 - least) * longest) + 1  # no copy is longer, so each lies within a region
    chosen = materialize(candidates(docs, parts, stride, least), run_dir(spark, "benchmark_candidates"))

    def regions(doc, words):
        numbers = range(_last_region(words, stride) + 1)
        return {"doc_id": pa.array([doc] * len(numbers), pa.int64()), "region": pa.array(numbers, pa.int64()),
                "near": pa.array([words[k * stride:(k + 2) * stride].tobytes() for k in numbers], pa.binary())}

    near = _scan(docs, regions, "doc_id long, region long, near binary",
                 _bitmap(chosen.select(F.coalesce("doc_id", F.lit(0)).alias("key"))))
    pairs = chosen.join(parts.select("item_id", "passage", "words"), ["item_id", "passage"])
    scores = (near.join(pairs, near["doc_id"].eqNullSafe(pairs["doc_id"]) & (near["region"] == pairs["region"]))
              .select(near["doc_id"], "item_id", "words", "near")
              .mapInArrow(_aligned, "doc_id long, item_id long, matched long, size long"))
    return (scores.where(_enough(F.col("matched"), F.col("size"), least)).groupBy("doc_id", "item_id")
            .agg(F.max(F.col("matched") / F.col("size")).alias("score"), F.max("matched").alias("matched")))


def without_benchmarks(docs: DataFrame, items: DataFrame, least: float = 0.6) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a test item, with all their columns."""
    return docs.join(contaminated(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti")
