"""The employee dimension fed from the snapshot feed read as a stream.

Micro-batches may cut a snapshot anywhere and files may arrive in any order, so every
micro-batch is first landed as it is (``landing/batch_id=N/snapshot=T``, rewritten whole if
that micro-batch is replayed). A snapshot is complete once a row with a later
``snapshot_ts`` has landed, or when the stream ends; complete snapshots are applied in time
order through ``DimensionLoader``, whose commit log records what was applied. Rows that land
for a snapshot already applied take the dimension back to the state before it, from where
it is applied again. So no row is lost, a restart applies no snapshot twice, and the result
does not depend on where micro-batches were cut. Only the snapshots still to be applied are
read from the landing folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.dates import wall_clock
from keelson.operators.scd import DimensionLoader, batch_instants
from keelson.session import run_dir
from keelson.sources.store import read_if_exists
from keelson.sources.tables import SCHEMAS
from keelson.streaming.sales_feed import table_stream

FEED_SCHEMA = SCHEMAS["employee_snapshots"]
LANDED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("snapshot", T.StringType())])


def _label(instant: Column) -> Column:
    """The folder name of a snapshot; names sort as their instants do."""
    return F.date_format(instant, "'t'yyyyMMddHHmmssSSSSSS")


class SnapshotFeedSink:
    """``foreachBatch`` sink landing snapshot rows and applying complete snapshots."""

    def __init__(self, spark: SparkSession, root: str, reinsert: bool = True):
        self.spark = spark
        self.landing = f"{root}/landing"
        self.loader = DimensionLoader(spark, f"{root}/dimension", reinsert)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.landing}/batch_id={batch_id}"
        (batch.select(*FEED_SCHEMA.fieldNames(), _label(F.col("snapshot_ts")).alias("snapshot"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("snapshot").parquet(path))
        earliest = self.spark.read.schema(LANDED_SCHEMA).parquet(path).agg(F.min("snapshot_ts")).first()[0]
        done = self.loader.applied_through()
        late = earliest if earliest and done and earliest <= done else None
        self.apply_complete(again_from=late)

    def apply_complete(self, final: bool = False, again_from: dt.datetime | None = None) -> int:
        """Apply landed snapshots that are complete (all of them when ``final``).

        ``again_from`` names the earliest applied snapshot that has received more rows.
        """
        landed = read_if_exists(self.spark, self.landing, LANDED_SCHEMA)
        if landed is None:
            return 0
        done = self.loader.applied_through()
        if again_from:
            landed = landed.where(F.col("snapshot") >= _label(wall_clock(again_from)))
        elif done:
            landed = landed.where(F.col("snapshot") > _label(wall_clock(done)))
        instants = batch_instants(landed)
        complete = [t for t in instants if final or t < instants[-1] or (done and t <= done)]
        if not complete:
            return 0
        pending = landed.where(F.col("snapshot") <= _label(wall_clock(complete[-1])))
        return self.loader.apply_all(pending.select(*FEED_SCHEMA.fieldNames()), again_from=again_from)


def run_snapshot_feed(spark: SparkSession, source_dir: str, root: str, reinsert: bool = True,
                      max_files_per_trigger: int | None = None, finish: bool = True) -> SnapshotFeedSink:
    """Process every snapshot file available in ``source_dir``; with ``finish`` the stream's
    end completes the last snapshot."""
    sink = SnapshotFeedSink(spark, root, reinsert)
    sink.loader.declare()
    query = (table_stream(spark, source_dir, "employee_snapshots", max_files_per_trigger)
             .writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if finish:
        sink.apply_complete(final=True)
    return sink


def streaming_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 employee dimension built from the snapshot feed read as a stream."""
    sink = run_snapshot_feed(spark, data_dir, run_dir(spark, "snapshot_feed"))
    return sink.loader.read()
