"""Reports for assortment, pricing and planning, over ``product_sales``.

Constants ending in ``_SQL`` state results in plain SQL over views named like the tables.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.itemsets import frequent_sets
from keelson.operators.ranking import latest_per_key
from keelson.plans.sales import SALES_LATEST_VERSION_SQL, VERSION_ORDER, latest_versions, tasks_for
from keelson.session import run_dir
from keelson.sources.store import materialize
from keelson.sources.tables import read_table

REVENUE = "decimal(31,2)"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def _value():
    """A line's revenue; an unknown quantity or price adds nothing."""
    return F.coalesce(F.col("quantity") * F.col("price"), F.lit(0))


# ---------------------------------------------------------------- baskets

def bought_together(spark: SparkSession, data_dir: str, per_baskets: int = 10_000) -> DataFrame:
    """Sets of products that at least one in ``per_baskets`` baskets holds; a basket is a customer's day.

    Supports are exact. Baskets of one product only count towards the total.
    """
    baskets = materialize(
        _sales(spark, data_dir).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("customer_id", "sale_date").agg(F.collect_set("product_id").alias("items")), run_dir(spark, "baskets"))
    least = max(-(-baskets.count() // per_baskets), 1)
    return frequent_sets(baskets, least).select(
        F.array_join(F.array_sort("items"), ",").alias("products"), F.size("items").alias("product_count"),
        F.col("freq").alias("basket_count"))


# ---------------------------------------------------------------- revenue at every level

CUBE = {"product_id": "all_products", "month": "all_months", "customer_id": "all_customers"}


def _totals(rows: DataFrame, tasks: int, *by: str) -> DataFrame:
    """``rows`` added up by some of the cube's columns, with a fixed share of the groups per task."""
    return rows.repartition(tasks, *by).groupBy(*by).agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))


def _level(rows: DataFrame) -> DataFrame:
    """Totals as rows of the cube: columns they lack are NULL and flagged."""
    missing = {c: F.lit(None).cast("string" if c == "month" else "long") for c in CUBE if c not in rows.columns}
    flags = {flag: F.lit(c in missing) for c, flag in CUBE.items() if flag not in rows.columns}
    return rows.withColumns(missing | flags).select(
        *CUBE, *CUBE.values(), F.col("lines").alias("line_count"), F.col("value").cast(REVENUE).alias("revenue"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the latest lines by product, month and customer, with every subtotal.

    Lines are added up once to the finest level; the other seven levels are made from that.
    Levels with customers grow with the sales, so the number of their tasks does too. Those
    without are few rows and are added up before they are shuffled.
    """
    lines = latest_versions(_sales(spark, data_dir)).select(
        "product_id", F.date_format("sale_date", "yyyy-MM").alias("month"), "customer_id",
        F.lit(1).alias("lines"), _value().alias("value"))
    finest = materialize(_totals(lines, tasks_for(_sales(spark, data_dir)), *CUBE), run_dir(spark, "sales_cube"))
    tasks = tasks_for(finest)
    by_month = _totals(finest, tasks, "month", "customer_id")
    levels = [finest, _totals(finest, tasks, "product_id", "customer_id"), by_month, _totals(by_month, tasks, "customer_id")]
    sums = [F.sum("lines").alias("lines"), F.sum("value").alias("value")]
    flags = [(F.grouping(c) == 1).alias(CUBE[c]) for c in ("product_id", "month")]
    levels.append(finest.groupBy("product_id", "month").agg(*sums).cube("product_id", "month").agg(*flags, *sums))
    return reduce(DataFrame.unionByName, map(_level, levels))


SALES_CUBE_SQL = """
WITH l AS (""" + SALES_LATEST_VERSION_SQL + """)
SELECT product_id, strftime(sale_date, '%Y-%m') AS month, customer_id, grouping(product_id) = 1 AS all_products,
       grouping(strftime(sale_date, '%Y-%m')) = 1 AS all_months, grouping(customer_id) = 1 AS all_customers,
       count(*) AS line_count, CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(31,2)) AS revenue
FROM l GROUP BY CUBE (product_id, strftime(sale_date, '%Y-%m'), customer_id)
"""


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue, as known at month ends, changed by late and corrected lines.

    A line counts with its last version of each month it was recorded in. What that version
    adds, and what it takes back from the version before, falls into the month it became known.
    """
    known = F.date_format("recorded_at", "yyyy-MM")
    versions = latest_per_key(_sales(spark, data_dir).withColumn("known_month", known), ["sales_id", "known_month"], VERSION_ORDER)
    sold = F.date_format("sale_date", "yyyy-MM")
    versions = versions.select("sales_id", "known_month", F.struct(sold.alias("sale_month"), _value().alias("value")).alias("now"))
    versions = versions.withColumn("before", F.lag("now").over(Window.partitionBy("sales_id").orderBy("known_month")))
    taken = F.when(F.col("before").isNotNull(), F.struct("before.sale_month", (-F.col("before.value")).alias("value")))
    changes = (versions.select("known_month", F.explode(F.array_compact(F.array("now", taken))).alias("c"))
               .groupBy("c.sale_month", "known_month").agg(F.sum("c.value").cast(REVENUE).alias("revenue_change"))
               .where("revenue_change <> 0"))
    so_far = F.sum("revenue_change").over(Window.partitionBy("sale_month").orderBy("known_month"))
    return changes.select("sale_month", "known_month", so_far.cast(REVENUE).alias("revenue"), "revenue_change")


REVENUE_RESTATEMENTS_SQL = """
WITH k AS (SELECT DISTINCT date_trunc('month', recorded_at) AS m FROM product_sales),
v AS (SELECT k.m, s.sales_id, max(s.recorded_at) AS at FROM k JOIN product_sales s ON s.recorded_at < k.m + INTERVAL 1 MONTH GROUP BY 1, 2),
l AS (SELECT m, sale_date, coalesce(quantity * price, 0) AS value FROM (
        SELECT v.m, s.*, row_number() OVER (PARTITION BY v.m, s.sales_id ORDER BY quantity DESC NULLS LAST,
               order_amount DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST,
               customer_id DESC NULLS LAST, price DESC NULLS LAST, quantity_sold DESC NULLS LAST) AS rn
        FROM v JOIN product_sales s ON s.sales_id = v.sales_id AND s.recorded_at = v.at) WHERE rn = 1),
r AS (SELECT d.sale_month, k.m, coalesce(sum(value), 0) AS revenue
      FROM (SELECT DISTINCT date_trunc('month', sale_date) AS sale_month FROM product_sales) d CROSS JOIN k
      LEFT JOIN l ON l.m = k.m AND date_trunc('month', l.sale_date) = d.sale_month GROUP BY 1, 2),
c AS (SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY sale_month ORDER BY m), 0) AS change FROM r)
SELECT strftime(sale_month, '%Y-%m') AS sale_month, strftime(m, '%Y-%m') AS known_month,
       CAST(revenue AS DECIMAL(31,2)) AS revenue, CAST(change AS DECIMAL(31,2)) AS revenue_change FROM c WHERE change <> 0
"""


# ---------------------------------------------------------------- prices

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def price_summaries(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """(product_id, day, line_count, prices): one mergeable sketch of the prices per product and day.

    ``accuracy`` is the sketch's size; 1000 keeps ranks within about 0.3%.
    """
    return (lines.where("product_id IS NOT NULL AND price IS NOT NULL").groupBy("product_id", F.col("sale_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.kll_sketch_agg_bigint((F.col("price") * 100).cast("long"), accuracy).alias("prices")))


def quantiles_from(summaries: DataFrame, *period, accuracy: int = 1000) -> DataFrame:
    """Line count and price quantiles per product and ``period`` columns, from ``price_summaries`` alone."""
    merged = summaries.groupBy("product_id", *period).agg(
        F.sum("line_count").alias("line_count"), F.kll_merge_agg_bigint("prices", accuracy).alias("prices"))
    quantiles = [(F.kll_sketch_get_quantile_bigint("prices", F.lit(share)).cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias(name)
                 for name, share in QUANTILES.items()]
    return merged.select(*[c for c in merged.columns if c != "prices"], *quantiles)


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and outer quantiles of the price per product, for each year and over all years.

    One summary per product and day is written; both results come from the summaries.
    """
    summaries = materialize(price_summaries(_sales(spark, data_dir)), run_dir(spark, "price_summaries"))
    years = quantiles_from(summaries, F.year("day").alias("year"))
    return years.unionByName(quantiles_from(summaries).withColumn("year", F.lit(None).cast("int")))


# ---------------------------------------------------------------- levels of demand

def level_changes(series: np.ndarray) -> list[int]:
    """Places where a new level begins, by the least squared deviations plus a price per change.

    The best cut of each beginning of the series is built from the best ones of shorter
    beginnings. A change costs 2 v ln n, where v is half the mean squared step.
    """
    n = len(series)
    price = float((np.diff(series)**2).mean()) * np.log(n) if n > 1 else 0.0
    if price == 0:
        return []
    centred = series - series.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    best, start = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0] = -price
    for end in range(1, n + 1):
        first = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end])**2 / (end - first)
        cost = best[:end] + spread + price
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    cuts, end = [], n
    while start[end]:
        end = start[end]
        cuts.append(int(end))
    return cuts[::-1]


def _breaks(months: pd.DataFrame) -> pd.DataFrame:
    """One product's level changes, from its months with sales."""
    values = np.zeros(months["at"].max() - months["at"].min() + 1)
    values[months["at"] - months["at"].min()] = months["revenue"]
    cuts = level_changes(values)
    levels = [part.mean() for part in np.split(values, cuts)]
    return pd.DataFrame({"product_id": months["product_id"].iloc[0], "at": np.array(cuts, np.int64) + months["at"].min(),
                         "level_before": levels[:-1], "level_after": levels[1:]})


def product_demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a product's monthly revenue moved to a new level, with the mean before and after.

    Lines are added up per product and month first, so a task sees a product's months only.
    """
    at = (F.year("sale_date") * 12 + F.month("sale_date") - 1).cast("long")
    months = (latest_versions(_sales(spark, data_dir)).where("product_id IS NOT NULL")
              .groupBy("product_id", at.alias("at")).agg(F.sum(_value()).cast("double").alias("revenue")))
    found = months.groupBy("product_id").applyInPandas(_breaks, "product_id long, at long, level_before double, level_after double")
    month = F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1)
    return found.select("product_id", month.alias("month"), "level_before", "level_after")
