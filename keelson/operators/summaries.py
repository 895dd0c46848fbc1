"""Group totals, thresholds, exact above-average tests, category counts and bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_totals(df: DataFrame, group, value: str, name: str) -> DataFrame:
    """sum(``value``) per group (NULL forming a group; NULL total when all values are NULL)."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*groups).agg(F.sum(value).alias(name))


def totals_above(df: DataFrame, group, value: str, name: str, threshold) -> DataFrame:
    """Groups whose total of ``value`` is strictly above ``threshold``."""
    return group_totals(df, group, value, name).where(F.col(name) > F.lit(threshold))


def above_group_mean(df: DataFrame, group: str | None, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the exact mean of their group's non-NULL values.

    The test ``value * count > sum`` is exact on decimals. The per-group sums are a small
    aggregate joined back on the group key (NULL groups never qualify); with no group the
    mean is a scalar subquery.
    """
    if group is None:
        stats = df.agg(F.sum(value).alias("s"), F.count(value).alias("n"))
        total, count = stats.select("s").scalar(), stats.select("n").scalar()
        return df.where(F.col(value) * count > total)
    stats = (df.where(F.col(group).isNotNull())
             .groupBy(group).agg(F.sum(value).alias("_sum"), F.count(value).alias("_count")))
    joined = df.join(stats, group, "inner")
    return joined.where(F.col(value) * F.col("_count") > F.col("_sum")).select(*df.columns)


def count_where(cond: Column, name: str) -> Column:
    """Number of rows where ``cond`` holds (0, never NULL)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias(name)


def bands(value: Column, bounds: list[tuple], default: str) -> Column:
    """Label from the first (lower bound, label) pair whose bound ``value`` reaches; else ``default``."""
    expr = None
    for bound, label in bounds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
