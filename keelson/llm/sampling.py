"""Bounded, repeatable samples and folds of documents by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def bounded_sample(rows: DataFrame, size: int, by: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """About ``size`` rows of ``rows``, or of each value of column ``by``; all if there are fewer.

    Rows are chosen by a hash of their id against a share computed from the exact counts, so
    the choice is the same however the rows are partitioned.
    """
    if by is None:
        return rows.where(in_share(size / max(1, rows.count()), id_col))
    share = rows.groupBy(by).agg((F.lit(size) / F.count(F.lit(1)) * _RANGE).alias("_share"))
    return rows.join(share, by).where(_place(id_col) < F.col("_share")).drop("_share")


def _place(id_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(7), F.col(id_col).cast("long")), F.lit(_RANGE))


def in_share(share: float, id_col: str = "doc_id") -> Column:
    """True for this share of all ids; tables filtered alike keep the same ids."""
    return _place(id_col) < int(min(1.0, share) * _RANGE)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
