"""Sales reports over ``product_sales`` and ``products``.

``product_sales`` is the largest table and arrives in ``recorded_at`` order with re-sent
and corrected lines; reports that count lines "as stored" read it directly, reports on
the business truth first keep the latest version of each ``sales_id``. One product holds
a large share of the lines, so every per-product computation aggregates per (product,
period) before any window runs. Constants ending in ``_SQL`` state results in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import dates
from keelson.functions.numeric import cents, growth_percent, rounded_ratio
from keelson.operators import ranking, summaries, trends
from keelson.operators.keys import key_violations
from keelson.operators.membership import without_match
from keelson.session import run_dir
from keelson.sources.store import VersionedTable
from keelson.sources.tables import SCHEMAS, read_table

AS_OF = dates.DEFAULT_AS_OF
SALE_COLUMNS = SCHEMAS["product_sales"].fieldNames()


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "product_sales")


def _line_value() -> F.Column:
    """quantity * price, NULL when either factor is NULL (so it adds nothing to a sum)."""
    return F.col("quantity") * F.col("price")


# ---------------------------------------------------------------- lines as stored

def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line and column as stored, read with the declared types."""
    return _sales(spark, data_dir)


SALE_LINES_SQL = "SELECT * FROM product_sales"


PRICE_TIERS = [(1000, "High Value"), (500, "Medium Value")]  # lower bounds, highest first
PRICE_TIER_DEFAULT = "Low Value"


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale line's unit price labelled as a high, medium or low value (NULL is low)."""
    return _sales(spark, data_dir).select(
        "sales_id", "price",
        summaries.bands(F.col("price"), PRICE_TIERS, PRICE_TIER_DEFAULT).alias("order_category"))


PRICE_TIERS_SQL = """
SELECT sales_id, price, CASE WHEN price >= 1000 THEN 'High Value' WHEN price >= 500 THEN 'Medium Value'
       ELSE 'Low Value' END AS order_category FROM product_sales
"""


def busy_product_days(spark: SparkSession, data_dir: str, more_than: int = 3) -> DataFrame:
    """Product and day pairs with more than ``more_than`` sale lines."""
    return (_sales(spark, data_dir).groupBy("product_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("sales_count")).where(F.col("sales_count") > more_than))


BUSY_PRODUCT_DAYS_SQL = """
SELECT product_id, sale_date, count(*) AS sales_count FROM product_sales
GROUP BY product_id, sale_date HAVING count(*) > 3
"""


def current_month_product_sales(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Sales value per product in the calendar month of ``as_of`` (a pushed-down date range)."""
    first, last = dates.month_range(as_of)
    month = _sales(spark, data_dir).where((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") <= F.lit(last)))
    return month.groupBy("product_id").agg(F.sum(_line_value()).cast("decimal(31,2)").alias("total_sales"))


CURRENT_MONTH_PRODUCT_SALES_SQL = """
SELECT product_id, CAST(sum(quantity * price) AS DECIMAL(31,2)) AS total_sales FROM product_sales
WHERE sale_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY product_id
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest sales value (NULL totals last, ties by smaller id)."""
    totals = _sales(spark, data_dir).groupBy("product_id").agg(
        F.sum(_line_value()).cast("decimal(31,2)").alias("total_sales"))
    return ranking.top_k(totals, k, F.col("total_sales").desc_nulls_last(),
                         F.col("product_id").asc_nulls_last())


TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(sum(quantity * price) AS DECIMAL(31,2)) AS total_sales FROM product_sales
GROUP BY product_id ORDER BY sum(quantity * price) DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 5
"""


def running_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quantity sold per product by sale date, on every sale line."""
    sales = _sales(spark, data_dir).select("sales_id", "product_id", "sale_date", "quantity_sold")
    out = trends.running_total(sales, ["product_id"], "sale_date", F.col("quantity_sold"), "running_total")
    return out.select("sales_id", "product_id", "sale_date", F.col("running_total").cast("bigint"))


RUNNING_QUANTITY_SQL = """
SELECT sales_id, product_id, sale_date,
       CAST(sum(quantity_sold) OVER (PARTITION BY product_id ORDER BY sale_date) AS BIGINT) AS running_total
FROM product_sales
"""


def daily_revenue(sales: DataFrame) -> DataFrame:
    """sum(quantity * price) per product (NULL a group) and sale date with lines."""
    return sales.groupBy("product_id", "sale_date").agg(
        F.sum(_line_value()).cast("decimal(31,2)").alias("revenue"))


def _three_point(daily: DataFrame, start: int, end: int, name: str) -> DataFrame:
    window_sum = trends.rows_window_sum(daily, ["product_id"], "sale_date", "revenue", start, end)
    value = rounded_ratio(cents(window_sum), F.lit(300), 2, "decimal(38,2)")
    return daily.select("product_id", "sale_date", "revenue",
                        F.when(F.col("revenue").isNotNull(), value).alias(name))


def trailing_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product revenue plus the two previous sale dates' revenue, over 3."""
    return _three_point(daily_revenue(_sales(spark, data_dir)), -2, 0, "rolling_avg_3_months")


def leading_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product revenue plus the two following sale dates' revenue, over 3."""
    return _three_point(daily_revenue(_sales(spark, data_dir)), 0, 2, "forecast_avg_3_months")


_THREE_POINT_SQL = """
WITH d AS (SELECT product_id, sale_date, CAST(sum(quantity * price) AS DECIMAL(31,2)) AS revenue
           FROM product_sales GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY product_id ORDER BY sale_date
                ROWS BETWEEN {lo} AND {hi}) * 100 AS HUGEINT) AS c FROM d)
SELECT product_id, sale_date, revenue,
       CASE WHEN revenue IS NOT NULL THEN
         CAST(CAST(sign(c) * ((200 * abs(c) + 300) // 600) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS {name}
FROM w
"""
TRAILING_AVG_SQL = _THREE_POINT_SQL.format(lo="2 PRECEDING", hi="CURRENT ROW", name="rolling_avg_3_months")
LEADING_AVG_SQL = _THREE_POINT_SQL.format(lo="CURRENT ROW", hi="2 FOLLOWING", name="forecast_avg_3_months")


def rising_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product months whose sales beat the product's previous month with sales."""
    monthly = trends.period_totals(_sales(spark, data_dir), ["product_id"],
                                   F.date_format("sale_date", "yyyy-MM"), "month",
                                   F.col("order_amount"), "monthly_sales")
    return trends.rising_periods(monthly, ["product_id"], "month", "monthly_sales").select(
        "product_id", "month", F.col("monthly_sales").cast("decimal(20,2)"))


RISING_MONTHLY_SALES_SQL = """
WITH m AS (SELECT product_id, strftime(sale_date, '%Y-%m') AS month, sum(order_amount) AS monthly_sales
           FROM product_sales GROUP BY 1, 2),
p AS (SELECT *, lag(monthly_sales) OVER (PARTITION BY product_id ORDER BY month) prev FROM m)
SELECT product_id, month, CAST(monthly_sales AS DECIMAL(20,2)) AS monthly_sales FROM p WHERE monthly_sales > prev
"""


def hours_to_date(spark: SparkSession, data_dir: str, target: dt.datetime = dt.datetime(2023, 3, 15)) -> DataFrame:
    """Signed count of hour boundaries from each line's arrival time to ``target``."""
    return _sales(spark, data_dir).select(
        "sales_id", "recorded_at", dates.hour_boundaries(F.col("recorded_at"), target).alias("date_difference"))


HOURS_TO_DATE_SQL = """
SELECT sales_id, recorded_at,
       CAST(date_diff('day', CAST(recorded_at AS DATE), DATE '2023-03-15') * 24 - hour(recorded_at) AS BIGINT)
       AS date_difference FROM product_sales
"""


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """sales_id values that are NULL or held by more than one line, with their counts."""
    return key_violations(_sales(spark, data_dir), "sales_id")


PRIMARY_KEY_CHECK_SQL = """
SELECT sales_id, count(*) AS row_count FROM product_sales GROUP BY sales_id
HAVING count(*) > 1 OR sales_id IS NULL
"""


# ---------------------------------------------------------------- latest versions

# Order deciding the surviving version of a sales_id: newest arrival, then the largest
# quantity, then the largest amount (NULL lowest). Copies equal on all three are then
# compared on the remaining columns in table order, largest and non-NULL first, so the
# more complete copy wins and the choice never depends on file or task order.
VERSION_ORDER = ["recorded_at", "quantity", "order_amount"]


TASK_ROWS = 200_000  # rows that one task sorts or adds up in memory


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should share ``rows``, so that a larger table means more tasks, not larger ones."""
    return rows.count() // TASK_ROWS + 1


def latest_versions(sales: DataFrame) -> DataFrame:
    """One row per sales_id: its most recently recorded version.

    Few ids repeat, so rows are shuffled by id first and sorted once, not before and after.
    """
    return ranking.latest_per_key(sales.repartition(tasks_for(sales), "sales_id"), "sales_id", VERSION_ORDER)


def sales_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of sale lines keeping the latest version of each sales_id.

    Writes the de-duplicated table and a one-row load report (rows read, kept, dropped)
    under a fresh folder; returns the committed table.
    """
    root = run_dir(spark, "product_sales_latest")
    table = VersionedTable(spark, f"{root}/product_sales", SCHEMAS["product_sales"])
    sales = _sales(spark, data_dir)
    table.replace(latest_versions(sales), label="latest version per sales_id")
    kept = table.read()
    report = load_report(sales, kept)
    report.write.mode("errorifexists").parquet(f"{root}/load_report")
    return kept


def load_report(read: DataFrame, kept: DataFrame) -> DataFrame:
    """One row: lines read, kept, and dropped as older versions or copies."""
    n_read = read.agg(F.count(F.lit(1))).scalar()
    n_kept = kept.agg(F.count(F.lit(1))).scalar()
    return read.sparkSession.range(1).select(
        n_read.alias("rows_read"), n_kept.alias("rows_kept"), (n_read - n_kept).alias("rows_dropped"))


def sales_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sale-line load's report: lines read, kept, and dropped as older versions or copies."""
    sales = _sales(spark, data_dir)
    return load_report(sales, latest_versions(sales))


SALES_LOAD_REPORT_SQL = """
SELECT count(*) AS rows_read, count(DISTINCT sales_id) + max(CASE WHEN sales_id IS NULL THEN 1 ELSE 0 END)
       AS rows_kept,
       count(*) - count(DISTINCT sales_id) - max(CASE WHEN sales_id IS NULL THEN 1 ELSE 0 END) AS rows_dropped
FROM product_sales
"""


SALES_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY recorded_at DESC NULLS LAST,
         quantity DESC NULLS LAST, order_amount DESC NULLS LAST, product_id DESC NULLS LAST,
         sale_date DESC NULLS LAST, customer_id DESC NULLS LAST, price DESC NULLS LAST,
         quantity_sold DESC NULLS LAST) rn FROM product_sales) WHERE rn = 1
"""


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product from the latest line versions, with growth and running revenue."""
    latest = latest_versions(_sales(spark, data_dir)).where(F.col("product_id").isNotNull())
    return monthly_trend(latest)


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per product and 'yyyy-MM': revenue, previous month's, growth percent and running revenue."""
    monthly = lines.groupBy("product_id", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    w = Window.partitionBy("product_id").orderBy("month")
    return monthly.select(
        "product_id", "month", "revenue",
        F.lag("revenue").over(w).alias("previous_revenue"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(20,2)").alias("running_revenue"),
    ).select("product_id", "month", "revenue", "previous_revenue",
             growth_percent(F.col("revenue"), F.col("previous_revenue")).alias("growth_percent"),
             "running_revenue")


PRODUCT_MONTHLY_TREND_SQL = """
WITH l AS (""" + SALES_LATEST_VERSION_SQL + """),
m AS (SELECT product_id, strftime(sale_date, '%Y-%m') AS month,
             CAST(coalesce(sum(order_amount), 0) AS DECIMAL(20,2)) AS revenue
      FROM l WHERE product_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY product_id ORDER BY month) AS previous_revenue,
             CAST(sum(revenue) OVER (PARTITION BY product_id ORDER BY month) AS DECIMAL(20,2)) AS running_revenue
      FROM m),
c AS (SELECT *, CAST((revenue - previous_revenue) * 100 AS HUGEINT) * 100 AS n,
             CAST(previous_revenue * 100 AS HUGEINT) AS d FROM p)
SELECT product_id, month, revenue, previous_revenue,
       CASE WHEN d IS NULL OR d = 0 THEN NULL ELSE
         CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) / 100
              AS DECIMAL(38,2)) END AS growth_percent,
       running_revenue
FROM c
"""


# ---------------------------------------------------------------- products

def products_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on no sale line, with NOT IN semantics (empty if any line lacks a product)."""
    return without_match(read_table(spark, data_dir, "products"), _sales(spark, data_dir),
                         "product_id", null_aware=True).select("product_id", "product_name")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_name FROM products
WHERE product_id NOT IN (SELECT product_id FROM product_sales)
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on no sale line, ignoring lines whose product is unknown."""
    return without_match(read_table(spark, data_dir, "products"), _sales(spark, data_dir),
                         "product_id").select("product_id", "product_name")


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_sales s WHERE s.product_id = p.product_id)
"""


# ---------------------------------------------------------------- approximate

def approx_distinct_buyers(spark: SparkSession, data_dir: str, log_registers: int = 14) -> DataFrame:
    """Estimated distinct customers per product, within about 1%, in one aggregation.

    The sketches stay small for products with few customers.
    """
    return _sales(spark, data_dir).groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)).cast("bigint").alias("buyers"))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Products holding at least ``share`` of all sale lines, in one pass.

    Lines are counted per product on every task; the total runs over these few counts.
    """
    counts = _sales(spark, data_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    of_all = F.col("n") / F.sum("n").over(Window.partitionBy())
    return (counts.select("product_id", of_all.alias("row_share"))
            .where(F.col("product_id").isNotNull() & (F.col("row_share") >= share)))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month revenue forecast per product from its monthly history.

    Monthly revenue per product comes from the latest line versions; all of a product's
    months with sales feed a least-squares trend (``regr_slope`` and
    ``regr_intercept`` over the month index, computed as aggregates, no UDF). The
    forecast for the month after the product's last month is the trend value, floored at
    zero; the mean of the last three months is reported alongside as a baseline.
    """
    latest = latest_versions(_sales(spark, data_dir)).where(F.col("product_id").isNotNull())
    month_start = F.trunc("sale_date", "month")
    monthly = latest.groupBy("product_id", month_start.alias("month_start")).agg(
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    idx = (F.year("month_start") * 12 + F.month("month_start")).cast("int")
    w = Window.partitionBy("product_id").orderBy(F.col("month_start").desc())
    months = monthly.withColumn("t", idx).withColumn("_back", F.row_number().over(w))
    y = F.col("revenue").cast("double")
    fit = months.groupBy("product_id").agg(
        F.max("t").alias("_last_t"), F.max("month_start").alias("last_month"),
        F.count(F.lit(1)).alias("months_observed"),
        F.regr_slope(y, F.col("t").cast("double")).alias("_slope"),
        F.regr_intercept(y, F.col("t").cast("double")).alias("_intercept"),
        F.avg(F.when(F.col("_back") <= 3, y)).alias("_avg3"),
        F.avg(y).alias("_mean"))
    trend = F.col("_intercept") + F.col("_slope") * (F.col("_last_t") + 1)
    forecast = F.greatest(F.coalesce(trend, F.col("_mean")), F.lit(0.0))
    return fit.select(
        "product_id", "last_month",
        F.add_months("last_month", 1).alias("forecast_month"),
        F.round(forecast, 2).cast("decimal(20,2)").alias("forecast_revenue"),
        F.round("_avg3", 2).cast("decimal(20,2)").alias("trailing_3_month_avg"),
        F.col("months_observed").cast("bigint"))


def rolling_three_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product with its average over this month and the two before it.

    Calendar months without lines count as 0, months before the product's first do not count.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date")
    monthly = latest_versions(_sales(spark, data_dir)).groupBy(
        "product_id", month.alias("m"), F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.coalesce(F.sum(_line_value()), F.lit(0)).cast("decimal(31,2)").alias("revenue"))
    by_month = Window.partitionBy("product_id").orderBy("m")
    three = F.sum("revenue").over(by_month.rangeBetween(-2, 0))
    observed = F.least(F.col("m") - F.min("m").over(by_month) + 1, F.lit(3))
    return monthly.select("product_id", "month", "revenue", rounded_ratio(
        cents(three), observed * 100, 2, "decimal(38,2)").alias("rolling_avg_3_months"))


ROLLING_THREE_MONTH_REVENUE_SQL = """
WITH l AS (""" + SALES_LATEST_VERSION_SQL + """),
m AS (SELECT product_id, date_trunc('month', sale_date) AS d, coalesce(sum(quantity * price), 0) AS revenue
      FROM l GROUP BY 1, 2),
f AS (SELECT product_id, min(d) AS first FROM m GROUP BY 1),
s AS (SELECT a.product_id, a.d, a.revenue, sum(b.revenue) AS total,
             least(3, date_diff('month', any_value(f.first), a.d) + 1) AS n
      FROM m a JOIN f ON a.product_id IS NOT DISTINCT FROM f.product_id
      JOIN m b ON a.product_id IS NOT DISTINCT FROM b.product_id
              AND date_diff('month', b.d, a.d) BETWEEN 0 AND 2
      GROUP BY 1, 2, 3)
SELECT product_id, strftime(d, '%Y-%m') AS month, CAST(revenue AS DECIMAL(31,2)) AS revenue,
       CAST(CAST((CAST(total * 100 AS HUGEINT) * 2 + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
       AS rolling_avg_3_months FROM s
"""
