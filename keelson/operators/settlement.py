"""Matching of two running totals: which payment settles which order.

A party's orders lie end to end on a scale of money, and so do its payments. A payment
settles the part of an order that it shares on the scale. Both scales are built from totals
per day, so a customer with a third of all rows is added up in parts. The scale is cut into
bins that hold a few dozen rows, and only rows that touch the same bin are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BIN = 32


def stretches(rows: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` on the party's scale to rows (party, day, id, amount), in order of day and id."""
    days = rows.groupBy("party", "day").agg(F.sum("amount").alias("_of_day"))
    earlier = Window.partitionBy("party").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("party", "day", F.coalesce(F.sum("_of_day").over(earlier), F.lit(0)).alias("_before"))
    in_day = Window.partitionBy("party", "day").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.sum("amount").over(in_day)
    return rows.join(days, ["party", "day"]).withColumn("end", end).withColumn("start", F.col("end") - F.col("amount")).drop("_before")


def settle(debts: DataFrame, credits: DataFrame) -> DataFrame:
    """(party, debt_id, credit_id, amount) where a credit settles part of a debt, first ones first.

    Both sides are rows (party, day, id, amount) with whole, positive amounts. What stays open
    of a debt has no ``credit_id``, and what is left of a credit no ``debt_id``.
    """
    sides = [stretches(rows) for rows in (debts, credits)]
    totals = [rows.groupBy("party").agg(F.sum("amount").alias(f"{name}_total"), F.count(F.lit(1)).alias(f"{name}_rows"))
              for rows, name in ((debts, "debt"), (credits, "credit"))]
    scale = totals[0].join(totals[1], "party", "full").fillna(0)
    longest = F.greatest("debt_total", "credit_total")
    width = F.ceil(longest * ROWS_PER_BIN / (F.col("debt_rows") + F.col("credit_rows")))
    scale = scale.select("party", "debt_total", "credit_total", width.cast("long").alias("width"))

    def placed(rows: DataFrame, name: str, other_total: str) -> DataFrame:
        """Rows on the scale, cut off where the other side's total ends."""
        return rows.join(scale, "party").select(
            "party", F.col("id").alias(f"{name}_id"), F.col("start").alias(f"{name}_start"), F.col("end").alias(f"{name}_end"),
            F.least("end", F.greatest("start", other_total)).alias(f"{name}_open"), "width")

    debts, credits = placed(sides[0], "debt", "credit_total"), placed(sides[1], "credit", "debt_total")

    def binned(rows: DataFrame, name: str) -> DataFrame:
        def bin_of(place: Column) -> Column:
            return F.floor(place / F.col("width"))

        return (rows.where(F.col(f"{name}_start") < F.col(f"{name}_open"))
                .withColumn("bin", F.explode(F.sequence(bin_of(F.col(f"{name}_start")), bin_of(F.col(f"{name}_open") - 1)))))

    start, end = F.greatest("debt_start", "credit_start"), F.least("debt_open", "credit_open")
    met = (binned(debts, "debt").join(binned(credits, "credit").drop("width"), ["party", "bin"])
           .where((start < end) & (F.floor(start / F.col("width")) == F.col("bin")))  # once, in the bin where they meet
           .select("party", "debt_id", "credit_id", (end - start).alias("amount")))

    def rest(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col(f"{name}_open") < F.col(f"{name}_end")).select(
            "party", f"{name}_id", (F.col(f"{name}_end") - F.col(f"{name}_open")).alias("amount"))

    return (met.unionByName(rest(debts, "debt"), allowMissingColumns=True)
            .unionByName(rest(credits, "credit"), allowMissingColumns=True))
