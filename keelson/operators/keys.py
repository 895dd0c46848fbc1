"""Keys: primary-key checks and gap-free sequence numbers.

A global ``row_number()`` window runs in a single task. ``with_row_numbers`` instead
range-partitions the rows on the ordering key, numbers rows inside each range, and adds
the sizes of all earlier ranges; the result equals a global ``ROW_NUMBER`` over a total
order while every task handles one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def key_violations(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(key).isNull() | (F.col(count_name) > 1))


def with_row_numbers(df: DataFrame, order: list, name: str = "row_number", start: int = 1,
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be a total order."""
    return number_rows(df, order, name, start, partitions)[0]


def number_rows(df: DataFrame, order: list, name: str = "row_number", start: int = 1,
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """``with_row_numbers`` that also returns how many rows were numbered.

    The rows are range-partitioned and checkpointed once (to the session's checkpoint
    folder), so the positions stay fixed if a task is retried. Only one count per range
    reaches the driver.
    """
    spark = df.sparkSession
    shared_dir(spark)  # sets the checkpoint folder where none is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_position",
                          F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)))
    ranged = ranged.checkpoint(eager=True)
    sizes = {r["_range"]: r["n"] for r in
             ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], start  # by range, so a row finds its own by position
    for part in range(max(sizes, default=0) + 1):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.col("_range"))
    return ranged.withColumn(name, offset + F.col("_position")).drop("_range", "_position"), total - start
