"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints of 64 bits link when they differ in at most ``radius`` bits, and groups are
the connected components of these links. Candidates come from 2**(radius+1) - 1 hash
tables. Table ``v`` looks only at the fingerprint bits selected by a mask, and the masks
are built so that any ``radius`` bit positions are all left out by at least one of them:
each bit position carries a vector of radius + 1 bits, and mask ``v`` selects the
positions whose vector has an odd product with ``v``. Fewer than radius + 1 vectors never
span the space, so some ``v`` is orthogonal to all of them. Hence every pair within the
radius meets in some table, and none is missed by chance.

Copies share a fingerprint and enter the tables once. A bucket with many different
fingerprints is split into blocks that are compared pairwise in separate tasks, and each
task returns a spanning forest of the links it finds rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelson.operators.components import connected_components
from keelson.session import run_dir
from keelson.sources.store import materialize

BITS = 64
SEED = 42
BLOCK = 2048  # fingerprints of one bucket that are compared within one block
_SLICE = 1 << 16  # hashes whose bits are counted at once
_PENDING = 1 << 19  # links held before they are reduced to a forest


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half the hashes.

    ASCII upper case is folded, words are separated by ASCII white space, repeated shingles
    count each time, and a text shorter than one shingle is hashed whole. A text without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    stops = (ends[width - 1:] - 1).tolist()
    starts = [0, *ends[:len(words) - width].tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)),
                         np.uint64, len(stops))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at:at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are held in a signed long.

    A null text counts as a text without words.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks over the fingerprint bits; any ``radius`` bits are all left out by one of them."""
    vectors = (1 << (radius + 1)) - 1
    carried = [i % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(carried) if (m & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def component_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 .. size-1 joined by links a-b: the smallest node of each one's component."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root = above


def bucket_forest(bucket: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``radius`` bits inside each bucket, as (node, root).

    ``bucket`` is sorted. Row i is compared with row i + 1, i + 2, ... as long as any bucket
    reaches that far; the links found are reduced to a forest whenever many are held.
    """
    left, right, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    rows, step = np.arange(len(bucket)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(bucket)]
        rows = rows[bucket[rows] == bucket[rows + step]]
        near = rows[np.bitwise_count(value[rows] ^ value[rows + step]) <= radius]
        left.append(near)
        right.append(near + step)
        held += len(near)
        if held > _PENDING or not len(rows):
            root = component_roots(len(bucket), np.concatenate(left), np.concatenate(right))
            node = np.flatnonzero(root != np.arange(len(bucket)))
            left, right, held = [node], [root[node]], len(node)
    return left[0], right[0]


def _bucket_links(radius: int):
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(bucket, node, value):
            a, b = bucket_forest(bucket, value, radius)
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

        held = [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)]
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            columns[2] = columns[2].view(np.uint64)
            held = [np.concatenate(pair) for pair in zip(held, columns)]
            if len(held[0]):
                whole = np.searchsorted(held[0], held[0][-1])  # the last bucket may go on
                yield found(*(c[:whole] for c in held))
                held = [c[whole:] for c in held]
        yield found(*held)

    return links


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) joining every two nodes (node, fingerprint) within ``radius`` bits.

    Links that follow from others are left out; the connected components are complete. The
    bucket entries are many times the nodes that Spark estimates them by, so they are merged
    with the counts rather than broadcast.
    """
    value = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(v), value.bitwiseAND(F.lit(_signed(mask)).cast("long")))
            for v, mask in enumerate(covering_masks(radius))]
    entries = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    split = (entries.hint("merge").join(shared, "bucket").withColumn("blocks", blocks).withColumn("own", own)
             .select("bucket", "node", "fingerprint", "blocks", "own",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("bucket"), "node", "fingerprint"))
    return (split.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_bucket_links(radius), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints differing
    in at most ``radius`` bits, the document's own included. Texts that are null, empty or
    blank share fingerprint 0 and link like any other. Rows repeating a doc_id each return a
    row; a row without doc_id returns one too, and never names a group.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "simhash")
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), f"{work}/fingerprints")
    nodes = materialize(marked.where("doc_id IS NOT NULL").groupBy("fingerprint")
                        .agg(F.min("doc_id").alias("node")), f"{work}/nodes")
    links = materialize(fingerprint_links(nodes, radius), f"{work}/links")
    groups = connected_components(links, "a", "b").withColumnRenamed("component", "component_id")
    named = materialize(
        nodes.hint("merge").join(groups, "node", "left")
        .select("fingerprint", F.coalesce("component_id", "node").alias("component_id")), f"{work}/groups")
    return marked.hint("merge").join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group.

    All columns are kept. Rows without doc_id belong to no group and stay; of rows that
    repeat one doc_id, one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius, id_col, text_col)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return (docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())))
