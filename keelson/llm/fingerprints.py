"""Document fingerprints from a text's least probable byte windows.

The entropy of every window of ``WINDOW`` bytes is counted over the whole corpus. How rarely
a window's entropy occurs ranks it, and the rarest window of each neighbourhood is a feature
of the text. Features go in order into a chain of Bloom filters: each is filled with up to
``CAPACITY`` features before the next begins. Two texts are as alike as their filters share
more bits than chance would give. So texts that share passages are found by fingerprints of
a twelfth of their size or less, wherever the passages are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import mixed

WINDOW = 16  # bytes; a multiple of 8
REACH = 8  # a feature is the rarest window among this many on either side; a power of two below WINDOW
FILTER = 256  # bytes of a Bloom filter
CAPACITY = 160  # features in a filter
HASHES = 5  # bits set by a feature
LEVELS = 1024  # of entropy
_SLICE = 1 << 16  # bytes looked at together
_GROUP = 1 << 20  # bytes of short texts that are joined before
_PLAIN = LEVELS // 2  # windows of lower entropy, such as ruled lines, are never rare

_SUMS = np.array([0, *(n * np.log2(n) for n in range(1, WINDOW + 1))]) * (LEVELS - 1) / (WINDOW * np.log2(WINDOW))
_SUMS = np.rint(_SUMS * 64).astype(np.int32)  # 64: less is lost to rounding
_STEPS = np.diff(_SUMS)


def entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data`` (bytes), as levels from 0 to ``LEVELS`` - 1.

    It changes from one window to the next by the byte that enters and the one that leaves,
    depending on how often the two occur in between.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        before[shift:] += same
        after[:-shift] += same
    changes = _STEPS[before[WINDOW - 1:]] - np.append(np.int32(0), _STEPS[after[:len(data) - WINDOW]])
    changes[0] = _SUMS[np.bincount(data[:WINDOW])].sum()
    return LEVELS - 1 - (np.cumsum(changes, dtype=np.int32) >> 6)


class _Texts:
    """Texts joined end to end, so that short ones are worked on together.

    No window that crosses an end counts. There are more of those in a row than ``REACH``, so
    a text's features don't depend on its neighbours. Texts shorter than a window are filled up.
    """

    def __init__(self, texts: list[bytes]):
        padded = [text.ljust(WINDOW, b"\0") if text else b"" for text in texts]
        self.data = np.frombuffer(b"".join(padded), np.uint8)
        self.ends = np.cumsum([len(text) for text in padded])
        self.crossing = (np.unique(self.ends)[:, None] - np.arange(WINDOW - 1, 0, -1)).ravel()

    def slices(self, margin: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first, last, levels, crossing) of stretches of windows with ``margin`` more around each."""
        windows = len(self.data) - WINDOW + 1
        for at in range(0, windows, _SLICE):
            low, high = max(0, at - margin), min(windows, at + _SLICE + margin)
            a, b = np.searchsorted(self.crossing, [low, high])
            yield low, at, entropies(self.data[low:high + WINDOW - 1]), self.crossing[a:b] - low


def _groups(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column in groups of about ``_GROUP`` bytes."""
    group, size = [], 0
    for text in column:
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= _GROUP:
            yield group
            group, size = [], 0
    yield group


def learned_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The rank of each level of entropy, rarest first, over all windows of all texts."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for group in _groups(batch.column(0)):
                for _, _, levels, crossing in _Texts(group).slices(0):
                    seen += np.bincount(levels, minlength=LEVELS) - np.bincount(levels[crossing], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(seen)], ["level", "windows"])

    seen = np.zeros(LEVELS)
    for level, windows in (docs.select(F.col(text_col).cast("binary").alias("text"))
                           .mapInArrow(counted, "level long, windows long").groupBy("level").sum("windows").collect()):
        seen[level] = windows
    return ranked(seen)


def ranked(seen: np.ndarray) -> np.ndarray:
    """The rank of each level by how often it was seen; equally rare ones by higher entropy."""
    seen = np.where(np.arange(LEVELS) < _PLAIN, np.inf, seen)
    ranks = np.empty(LEVELS, np.uint16)
    ranks[np.lexsort([-np.arange(LEVELS), seen])] = np.arange(LEVELS)
    return ranks


def _lowest(ranks: np.ndarray) -> np.ndarray:
    """The least of every ``REACH`` neighbouring values."""
    width = 1
    while width < REACH:
        ranks = np.minimum(ranks[:-width], ranks[width:])
        width *= 2
    return ranks


def features(texts: _Texts, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, 64-bit hash) of all features, in order.

    A feature is the rarest window of its neighbourhood, or the first of equally rare ones.
    """
    found = [np.empty(0, np.int64)]
    for low, at, levels, crossing in texts.slices(REACH):
        near = np.full(len(levels) + 2 * REACH, LEVELS, np.uint16)
        own, near[REACH:-REACH] = near[REACH:-REACH], ranks[levels]
        own[crossing] = LEVELS
        least = _lowest(near)
        places = np.flatnonzero((own < least[:len(own)]) & (own <= least[REACH + 1:])) + low
        found.append(places[(places >= at) & (places < at + _SLICE)])
    places = np.concatenate(found)
    parts = texts.data[places[:, None] + np.arange(WINDOW)].view(np.uint64)
    hashes = np.zeros(len(places), np.uint64)
    for k in range(parts.shape[1]):
        hashes = mixed(hashes * np.uint64(3) + parts[:, k] + np.uint64(1))
    return np.searchsorted(texts.ends, places, side="right"), hashes


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """Each text's chain of Bloom filters; empty for an empty text."""
    owners, hashes = features(_Texts(texts), ranks)
    counts = np.bincount(owners, minlength=len(texts))
    filters = -(-counts // CAPACITY)
    starts = np.cumsum(filters) - filters
    row = starts[owners] + (np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]) // CAPACITY
    bits = np.zeros((filters.sum(), FILTER * 8), bool)
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER * 8)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:a + n].tobytes() for a, n in zip(starts.tolist(), filters.tolist())]


def with_fingerprints(docs: DataFrame, ranks: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column of ``columns`` replaced by its fingerprint under the new name.

    Equal texts have equal fingerprints. Those of null and empty texts are empty.
    """
    others = [c for c in docs.columns if c not in columns]
    schema = docs.select(*others, *[F.lit(b"").alias(name) for name in columns.values()]).schema

    def printed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array([p for group in _groups(batch.column(name)) for p in fingerprints(group, ranks)], pa.binary())
                      for name in columns]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *prints], schema.names)

    return docs.select(*others, *[F.col(c).cast("binary").alias(c) for c in columns]).mapInArrow(printed, schema)


def _likeness(one: bytes, other: bytes) -> float:
    if one == other:
        return 1.0
    chains = sorted((one, other), key=lambda chain: (len(chain), chain))
    a, b = (np.frombuffer(chain, np.uint64).reshape(-1, FILTER // 8) for chain in chains)
    if not len(a):
        return 0.0
    b = np.concatenate([b, b[:-1] | b[1:]])
    sizes, others = (np.bitwise_count(p).sum(axis=1, dtype=np.int64) for p in (a, b))
    total = 0.0
    for row, size in zip(a, sizes):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = size * others / (FILTER * 8)
        total += size * max(0.0, float(((shared - chance) / (np.minimum(size, others) - chance)).max()))
    return min(1.0, total / float(sizes.sum()))


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter chain is compared with the filter of the other, or two in a row,
    that share most of its bits: where text was inserted before, its features are spread over
    two. Shared bits count beyond those expected by chance, relative to the smaller filter. Equal fingerprints, also empty ones, give 1; an empty and another one 0.
    """

    @F.pandas_udf("double")
    def compared(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([_likeness(a, b) for a, b in zip(one, other)], dtype=float)

    return compared(one, other)
