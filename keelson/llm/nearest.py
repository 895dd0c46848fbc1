"""Nearest neighbours by a block matrix join with int8 product tiles.

Queries and candidates are cut into blocks, and every pair of blocks meets in one task.
There, vectors rounded to 8-bit integers are multiplied tile by tile. Rounding moves a
vector by a known distance, so each product gives a distance with a bound on its error. A
candidate survives if its smallest possible distance is within the ``k``-th smallest of the
largest possible ones. Survivors are measured on the original vectors in double precision,
and each query's heap keeps the ``k`` nearest over all tiles. The result is exact.

A candidate block is sent once per query block of ``QUERY_BLOCK`` vectors, so one copy of
the candidates is moved until there are more queries than that.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 32_768
_TILE = 2048  # candidates multiplied at once
_QUERIES = 256  # queries multiplied at once


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) without vectors that are null, empty or zero or hold null, NaN or infinity."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")))


class Rounded:
    """Vectors as 8-bit integers times a scale per row, with the distance that rounding moves them."""

    def __init__(self, vectors: np.ndarray):
        peak = np.abs(vectors).max(axis=1)
        self.scale = np.where(peak > 0, peak / 127, 1.0)
        self.whole = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.error = np.linalg.norm(vectors - near, axis=1)
        self.square = (near**2).sum(axis=1)

    def distances(self, rows: slice, other: Rounded, others: slice) -> np.ndarray:
        """Distances between the rounded vectors of two ranges.

        The integer products are summed in double precision, where they are exact and use
        the fast matrix product that integers lack.
        """
        product = self.whole[rows].astype(np.float64) @ other.whole[others].astype(np.float64).T
        product *= self.scale[rows, None] * other.scale[None, others]
        return np.sqrt(np.maximum(self.square[rows, None] + other.square[None, others] - 2 * product, 0))


def block_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """(query_id, vec_id, distance) of each query's ``k`` nearest vectors, the query's own id left out."""
    found: list[tuple[int, int, float]] = []
    fixed, moving = Rounded(queries), Rounded(vectors)
    for a in range(0, len(queries), _QUERIES):
        rows = slice(a, min(a + _QUERIES, len(queries)))
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(rows.stop - a)]
        limit = np.full(rows.stop - a, np.inf)  # no vector beyond it can be among the nearest
        for b in range(0, len(vectors), _TILE):
            others = slice(b, min(b + _TILE, len(vectors)))
            near = fixed.distances(rows, moving, others)
            slack = (fixed.error[rows, None] + moving.error[None, others]) * (1 + 1e-9) + 1e-6 * (1 + near)
            own = query_ids[rows, None] == ids[None, others]
            most = np.where(own, np.inf, near + slack)
            if most.shape[1] > k:
                np.minimum(limit, np.partition(most, k - 1, axis=1)[:, k - 1], out=limit)
            row, column = np.nonzero((near - slack <= limit[:, None]) & ~own)
            exact = np.sqrt(((queries[rows][row] - vectors[others][column])**2).sum(axis=1))
            for q, distance, vec in zip(row.tolist(), exact.tolist(), ids[others][column].tolist()):
                entry = (-distance, -vec)  # the heap's first entry is the furthest
                if len(heaps[q]) < k:
                    heapq.heappush(heaps[q], entry)
                elif entry > heaps[q][0]:
                    heapq.heapreplace(heaps[q], entry)
            for q, heap in enumerate(heaps):
                if len(heap) == k:
                    limit[q] = min(limit[q], -heap[0][0])
        found += [(int(query_ids[a + q]), -vec, -far) for q, heap in enumerate(heaps) for far, vec in heap]
    return found


def _layers(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of the distinct rows, split so that no id is twice in a layer."""
    vectors = table.column("vector").combine_chunks()
    ids, vectors = table.column("vec_id").to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)
    order = np.lexsort([*vectors.T, ids]) if len(np.unique(ids)) < len(ids) else np.arange(len(ids))
    ids, vectors = ids[order], vectors[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1))
    ids, vectors = ids[new], vectors[new]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    layer = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return [(ids[layer == k], vectors[layer == k]) for k in range(layer.max() + 1)]


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest candidates, all if there are fewer.

    ``score`` is the Euclidean distance in double precision; equal distances rank by smaller
    vec_id, and a query never finds its own id. Vectors that are null or zero or hold null or
    non-finite components take no part. Only vectors of equal length are compared. Several
    vectors under one id, as query or candidate, are as near as the nearest of them.
    """
    queries, candidates = usable(queries, id_col, vector_col), usable(candidates, id_col, vector_col)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    place, length = F.xxhash64("vec_id"), F.size("vector").alias("length")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select("*", length, F.pmod(place, F.lit(query_blocks)).cast("int").alias("q"), every(blocks).alias("c"))
    right = candidates.select("*", length, F.pmod(place, F.lit(blocks)).cast("int").alias("c"), every(query_blocks).alias("q"))

    def met(some: pa.Table, others: pa.Table) -> pa.Table:
        rows = [row for queries in _layers(some) for candidates in _layers(others)
                for row in block_neighbours(*queries, *candidates, k)] if len(some) and len(others) else []
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in
                         enumerate([pa.int64(), pa.int64(), pa.float64()])], ["query_id", "vec_id", "score"])

    keys = ["length", "q", "c"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(met, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    nearest = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
