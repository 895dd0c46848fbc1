"""Sale lines read as a stream: a latest-version table and daily product revenue kept current.

Lines arrive in ``recorded_at`` order, re-sent or corrected under the same ``sales_id``
and up to 60 days after their sale date, so no watermark may drop them. A correction may
change anything but the id, the sale date included.

Each micro-batch is reduced to the newest version per ``sales_id`` and written to a folder
of its own; no file of another micro-batch is ever touched. Readers merge by ``sales_id``
and take the newest version. At the end of a run the merged lines are written as a new
version of the table, which a commit record then puts in place of the micro-batches it
covers, so later readers merge little.

Daily revenue is computed anew from the merged lines, which a run has just written, so a
micro-batch costs no more than its own lines however large the table has grown. Asked for
between two merges, it is computed from the lines that have arrived by then.

What a micro-batch writes depends only on the micro-batches before it, so one replayed
after a failure writes the same rows to the same folder, and a restart loses and counts no
line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.plans.sales import SALES_LATEST_VERSION_SQL, latest_versions
from keelson.session import run_dir
from keelson.sources.store import VersionedTable, materialize, read_if_exists
from keelson.sources.tables import SCHEMAS

SALES_SCHEMA = SCHEMAS["product_sales"]
SALE_COLUMNS = SALES_SCHEMA.fieldNames()
BATCH = T.StructField("batch_id", T.LongType())
DAY_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("sale_date", T.DateType()),
    T.StructField("line_count", T.LongType()), T.StructField("revenue", T.DecimalType(31, 2))])


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files ``<table>*.parquet`` arriving in ``source_dir``, read as a stream with the declared schema."""
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


class LatestSalesSink:
    """``foreachBatch`` sink: upsert by sales_id, optionally keep daily product revenue."""

    def __init__(self, spark: SparkSession, root: str, daily: bool = False):
        self.spark = spark
        self.arrived = f"{root}/arrived"
        self.table = VersionedTable(spark, f"{root}/product_sales", SALES_SCHEMA)
        self.days = VersionedTable(spark, f"{root}/daily_revenue", DAY_SCHEMA) if daily else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._merged_through():  # else replayed after its lines were merged into the table
            materialize(latest_versions(batch.select(*SALE_COLUMNS)), f"{self.arrived}/batch_id={batch_id}")

    def _merged_through(self) -> int:
        """The last micro-batch whose lines the table holds."""
        head = self.table.latest()
        return int(head[2]) if head else -1

    def _arrived(self) -> DataFrame | None:
        """Lines of the micro-batches that the table does not hold yet."""
        arrived = read_if_exists(self.spark, self.arrived, T.StructType([*SALES_SCHEMA.fields, BATCH]))
        return None if arrived is None else arrived.where(F.col("batch_id") > self._merged_through())

    def _last_arrived(self) -> int | None:
        """The last micro-batch that the table does not hold yet, if any."""
        arrived = self._arrived()
        return None if arrived is None else arrived.agg(F.max("batch_id")).first()[0]

    def lines(self) -> DataFrame:
        """The latest version of every sale line."""
        arrived = self._arrived()
        if arrived is None:
            return self.table.read()
        return latest_versions(self.table.read().unionByName(arrived.drop("batch_id")))

    def merge(self) -> None:
        """Write the latest versions as the table, in place of the micro-batches so far, and its daily revenue."""
        last = self._last_arrived()
        if last is not None:
            self.table.replace(self.lines(), label=str(last))
        if self.days and not self._days_current():
            self.days.replace(daily_revenue(self.table.read()), label=str(self._merged_through()))

    def _days_current(self) -> bool:
        """Whether the stored daily revenue was computed from the table as it is."""
        head = self.days.latest()
        return head is not None and int(head[2]) == self._merged_through()

    def daily_revenue(self) -> DataFrame:
        """Line count and revenue per product and sale date, over all lines so far."""
        if self.days and self._last_arrived() is None and self._days_current():
            return self.days.read()
        return daily_revenue(self.lines())


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Line count and sum(quantity * price) per product and sale date."""
    return lines.groupBy("product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,2)").alias("revenue"))


def run_sales_feed(spark: SparkSession, source_dir: str, root: str, daily: bool = False,
                   max_files_per_trigger: int | None = None) -> LatestSalesSink:
    """Process every sale-line file available in ``source_dir`` and stop (restartable)."""
    sink = LatestSalesSink(spark, root, daily)
    query = (table_stream(spark, source_dir, "product_sales", max_files_per_trigger)
             .writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sink.merge()
    return sink


def streaming_sales_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every sale line, maintained from the sale-line stream."""
    return run_sales_feed(spark, data_dir, run_dir(spark, "sales_feed")).table.read()


def streaming_daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per product maintained from the sale-line stream (each line once, latest version)."""
    return run_sales_feed(spark, data_dir, run_dir(spark, "sales_feed"), daily=True).days.read()


def product_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per product maintained from the sale-line stream, late and corrected lines applied."""
    days = run_sales_feed(spark, data_dir, run_dir(spark, "sales_feed"), daily=True).days.read()
    return days.groupBy("product_id", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.sum("line_count").alias("line_count"), F.sum("revenue").cast("decimal(31,2)").alias("revenue"))


PRODUCT_REVENUE_BY_MONTH_SQL = """
WITH l AS (""" + SALES_LATEST_VERSION_SQL + """)
SELECT product_id, strftime(sale_date, '%Y-%m') AS month, count(*) AS line_count,
       CAST(sum(quantity * price) AS DECIMAL(31,2)) AS revenue FROM l GROUP BY 1, 2
"""


DAILY_PRODUCT_REVENUE_SQL = """
WITH l AS (""" + SALES_LATEST_VERSION_SQL + """)
SELECT product_id, sale_date, count(*) AS line_count,
       CAST(sum(quantity * price) AS DECIMAL(31,2)) AS revenue FROM l GROUP BY 1, 2
"""
