"""Semi and anti joins: rows with or without a match in another table.

``IN`` / ``EXISTS`` become left-semi joins and ``NOT EXISTS`` / ``LEFT JOIN ... IS NULL``
become left-anti joins, which never multiply rows and let Spark broadcast or shuffle
only the key column of the other side. That column is reduced to distinct values first:
a map-side partial aggregate that collapses a hot key (one customer holding a third of
the orders) on every task, and whose hash partitioning the join then reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_match(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some ``other_key`` of ``other`` (NULL never matches)."""
    keys = other.select(F.col(other_key or key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(keys, df[key] == keys["_k"], "left_semi")


def without_match(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None,
                  null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no ``other_key`` of ``other``.

    With ``null_aware`` the result follows ``NOT IN``: empty when ``other`` holds a NULL
    key, and rows with a NULL ``key`` never qualify when ``other`` is not empty.
    """
    okey = other_key or key
    keys = other.select(F.col(okey).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = df.join(keys, df[key] == keys["_k"], "left_anti")
    if not null_aware:
        return unmatched
    # 1 when ``other`` holds a NULL key, 0 when it holds none, NULL when it is empty. A
    # scalar subquery keeps the anti join an ordinary shuffle join instead of the
    # broadcast-only null-aware plan, so the key set may be of any size.
    has_null = other.agg(F.max(F.col(okey).isNull().cast("int"))).scalar()
    return unmatched.where(has_null.isNull() | ((has_null == 0) & F.col(key).isNotNull()))
