"""Duplicate detection and removal.

Every operator here aggregates per key with partial (map-side) aggregation and joins the
small per-key result back, instead of a window over the raw rows: a key that holds a
third of the table (NULL emails, a hot customer) is then counted in pieces on every task
rather than sorted inside one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def repeated_keys(df: DataFrame, keys, count_name: str = "row_count") -> DataFrame:
    """Key values (NULL forming a group) held by more than one row, with their row counts."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def rows_with_repeated_key(df: DataFrame, keys) -> DataFrame:
    """Every row whose key (NULL forming a group) is held by more than one row."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    repeated = repeated_keys(df, keys).select(*keys)
    return df.join(repeated, _null_safe_on(df, repeated, keys), "left_semi")


def repeat_total(df: DataFrame, key: str, name: str = "total_duplicates") -> DataFrame:
    """Sum over repeated key groups of n(n-1): each row of a group of n adds n-1.

    One row; NULL when no key repeats.
    """
    counts = repeated_keys(df, key, "n")
    return counts.agg(F.sum(F.col("n") * (F.col("n") - 1)).cast("bigint").alias(name))


def surplus_rows(df: DataFrame, key: str, name: str = "surplus_rows") -> DataFrame:
    """Sum over repeated key groups of n-1: the rows a de-duplication would remove."""
    counts = repeated_keys(df, key, "n")
    return counts.agg(F.sum(F.col("n") - 1).cast("bigint").alias(name))


def losing_ids(df: DataFrame, group: str, id_col: str) -> DataFrame:
    """Ids that a numbering of each ``group`` (NULL one group) by ascending id puts above 1.

    Within a group only the first row survives: every larger id loses, and the smallest id
    also loses when it appears on two rows of the group (its second copy is numbered 2).
    """
    pairs = df.groupBy(group, id_col).agg(F.count(F.lit(1)).alias("copies"))
    first = pairs.groupBy(group).agg(F.min(id_col).alias("_first"))
    joined = pairs.join(first, pairs[group].eqNullSafe(first[group]))
    lose = (joined[id_col] > joined["_first"]) | (joined["copies"] > 1)
    return joined.where(lose).select(joined[id_col]).distinct()
