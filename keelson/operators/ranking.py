"""Ranking, top-k and n-th value operators.

Top-k goes through ``orderBy().limit()``, which Spark runs as a per-partition top-k and a
final merge of k rows per task (``TakeOrderedAndProject``). Ranks inside a partition are
computed from counts per distinct (partition, value) pair, so a department holding a
third of the rows is pre-aggregated instead of sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (which should end with a unique tie-breaker)."""
    return df.orderBy(*order).limit(k)


def nested_max(df: DataFrame, col: str, depth: int, name: str) -> DataFrame:
    """The ``depth``-th largest distinct non-NULL value by nested maxima; one row, NULL if absent.

    Each level is a global max below the previous one: a scan with partial aggregation,
    planned as a scalar subquery of the next level.
    """
    bound = df.agg(F.max(col)).scalar()
    for _ in range(depth - 1):
        bound = df.where(F.col(col) < bound).agg(F.max(col)).scalar()
    return df.sparkSession.range(1).select(bound.alias(name))


def smallest_of_top_distinct(df: DataFrame, col: str, k: int, name: str) -> DataFrame:
    """Among the ``k`` largest distinct values (NULL below all others), the smallest one."""
    distinct = df.select(col).distinct()
    top = distinct.orderBy(F.col(col).desc_nulls_last()).limit(k)
    return top.orderBy(F.col(col).asc_nulls_first()).limit(1).select(F.col(col).alias(name))


def values_at_rank(df: DataFrame, col: str, rank: int) -> DataFrame:
    """Distinct values holding ``rank`` when rows are ranked by ``col`` descending with gaps.

    Only the ``rank`` largest distinct values can hold it, so the counts of those few
    values decide; no global sort of the rows happens.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col(col).desc_nulls_last()).limit(rank)
    w = Window.orderBy(F.col(col).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.withColumn("_rank", F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1)
    return ranked.where(F.col("_rank") == rank).select(col)


def rank_within(df: DataFrame, partition: str, col: str, name: str = "rank") -> DataFrame:
    """Add the gap-leaving rank of ``col`` (descending, NULL last) inside ``partition``.

    rank = 1 + rows of the same partition with a strictly larger value. Computed on the
    distinct (partition, value) pairs with their counts, then joined back.
    """
    counts = df.groupBy(partition, col).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(partition).orderBy(F.col(col).desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(partition, col,
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    on = df[partition].eqNullSafe(ranks[partition]) & df[col].eqNullSafe(ranks[col])
    return df.join(ranks, on, "inner").select(df["*"], ranks[name])


def latest_per_key(df: DataFrame, key, order: list[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order`` (struct order, NULL lowest).

    An aggregate rather than a window, so each key is reduced on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    reduced = df.groupBy(*keys).agg(best)
    return (reduced.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def last_two_difference(df: DataFrame, key: str, order: list[str], value: str,
                        name: str) -> DataFrame:
    """Per key with at least two rows: ``value`` of its largest row by ``order`` minus that
    of its second largest (``order`` must tell a key's rows apart; NULL values give NULL).

    Spark keeps only each key's two largest rows on every task before the shuffle, so a key
    holding a third of the rows arrives as a few.
    """
    newest = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    last = df.select(key, *order, value).withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= 2)
    first, second = [F.max(F.when(F.col("_n") == n, F.col(value))) for n in (1, 2)]
    return (last.groupBy(key).agg((first - second).alias(name), F.max("_n").alias("_rows"))
            .where(F.col("_rows") == 2).drop("_rows"))
