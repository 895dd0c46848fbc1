"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened vectors are centred, turned onto the main axes of their covariance and scaled to
variance one. The axes come from alternating products of the centred rows X with a few
vectors v and with u = Xv. Both sides are kept orthogonal to all vectors before them. That
leaves a small bidiagonal matrix, whose singular values are the deviations along the axes.

Each step is one distributed pass. A task multiplies its own rows and returns sums of a size
set by the vector length, so neither rows nor the long vectors u are ever gathered: u is
remembered as the combination of columns that makes it. Vectors are worked on in blocks,
which divides the number of passes by the block's width.

Entries are whole numbers (fixed-point), so that the mean is exact in any order of addition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 31  # entry; keeps products with the number of rows within 64 bits
_NOTHING = 1e-10  # relative length from which a direction counts as none


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(vec_id, vector) without vectors that are null, empty or hold null entries or ones beyond ``LARGEST``.

    Of vectors of several lengths, those of the most common length remain.
    """
    vector = F.col(vector_col).cast("array<long>")
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    found = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(fits & (F.size(vector) > 0))
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (lengths["length"] if lengths else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``part(rows)``, an array of fixed size."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    rows = (vectors.select("vector").mapInArrow(summed, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([r["value"] for r in rows])


def _orthonormal(vectors: np.ndarray, others: np.ndarray, scale: float) -> np.ndarray:
    """A basis of what the columns of ``vectors`` add to the orthonormal columns ``others``."""
    for _ in range(2):  # once more removes what rounding left
        vectors = vectors - others @ (others.T @ vectors)
    basis, lengths, _ = np.linalg.svd(vectors, full_matrices=False)
    basis = basis[:, lengths > _NOTHING * scale]
    return np.linalg.qr(basis - others @ (others.T @ basis))[0]


def principal_axes(products: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, count: int,
                   block: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """(axes as columns, singular values) of X, largest first, at most ``count``.

    ``products(w)`` returns uᵀu and Xᵀu of u = Xw. The search ends when the wanted axes no
    longer change or no direction is left. Axes along which X does not vary are left out.
    """
    right = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(block, size))))[0]
    rights, made, images = right, np.empty((size, 0)), np.empty((size, 0))  # u = X made; images = Xᵀu
    scale = 0.0
    while True:
        ways = right
        for _ in range(2):
            ways = ways - made @ (images.T @ ways)  # keeps u orthogonal to all before it
        square, image = products(ways)
        lengths, turn = np.linalg.eigh(square)
        scale = max(scale, np.sqrt(max(lengths.max(), 0)))
        real = lengths > (_NOTHING * scale)**2 + 1e-300
        turn = turn[:, real] / np.sqrt(lengths[real])
        made, images = np.hstack([made, ways @ turn]), np.hstack([images, image @ turn])
        left, values, axes = np.linalg.svd(images.T @ rights, full_matrices=False)
        right = _orthonormal(images[:, images.shape[1] - turn.shape[1]:], rights, scale)
        rest = images.T @ right  # what the next vectors would add
        open_ends = np.linalg.norm(rest.T @ left[:, :count], axis=0)
        if not right.shape[1] or (len(values) >= count and (open_ends <= 1e-14 * scale).all()):
            kept = values[:count] > 1e-7 * scale
            return (rights @ axes[:count].T)[:, kept], values[:count][kept]
        right = right[:, :block]
        rights = np.hstack([rights, right])


class Whitening:
    """The mean and main axes of a set of vectors.

    ``explained`` is each component's share of the total variance, and ``identity_error`` the
    largest difference between the covariance of the whitened vectors and the identity.
    """

    def __init__(self, rows: int, sums: np.ndarray, turn: np.ndarray, explained: np.ndarray, identity_error: float):
        self.rows, self.sums, self.turn = rows, sums, turn
        self.explained, self.identity_error = explained, identity_error

    @classmethod
    def fit(cls, vectors: DataFrame, components: int = 32) -> Whitening:
        """Learn from all of ``vectors`` (``usable``). There are fewer components if fewer directions vary."""
        totals = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
        if not len(totals):
            return cls(0, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), 0.0)
        sums, rows = totals[:-1], int(totals[-1])
        size = len(sums)

        def centred(x: np.ndarray) -> np.ndarray:
            return (x * rows - sums) / rows

        def products(ways: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            def both(x: np.ndarray) -> np.ndarray:
                x = centred(x)
                u = x @ ways
                return np.vstack([u.T @ u, x.T @ u])

            found = _summed(vectors, both, "double").reshape(-1, ways.shape[1])
            return found[:ways.shape[1]], found[ways.shape[1]:]

        axes, values = principal_axes(products, size, min(components, size))
        turn = axes / values * np.sqrt(rows)
        checked = _summed(vectors, lambda x: np.append((centred(x) @ turn).T @ (centred(x) @ turn), (centred(x)**2).sum()), "double")
        covariance = checked[:-1].reshape(len(values), len(values)) / rows
        error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
        return cls(rows, sums, turn, values**2 / max(checked[-1], 1e-300), error)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """(vec_id, deviation, whitened) of every row of ``vectors`` (``usable``).

        ``deviation`` is the squared distance from the mean times the squared number of rows
        learned from, exact; null beyond 64 bits. ``whitened`` has one entry per component.
        """
        rows, sums, turn = self.rows, self.sums, self.turn

        def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    far = _matrix(batch.column(1)) * rows - sums
                    large = (far.astype(float)**2).sum(axis=1) > 9.2e18
                    found = far / rows @ turn
                    ends = np.arange(0, found.size + 1, turn.shape[1]) if turn.shape[1] else np.zeros(len(found) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array((far**2).sum(axis=1), mask=large),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))],
                        ["vec_id", "deviation", "whitened"])

        return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
                .mapInArrow(whitened, "vec_id long, deviation long, whitened array<double>"))
