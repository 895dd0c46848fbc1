"""User sessions kept current from the event stream.

Events arrive in any order, twice or days late, so no watermark may drop them. The stream
keeps the distinct events of every user and hour as aggregation state, where a late event
touches one hour only and a user with a third of all events is spread over many keys. Each
micro-batch writes the activity of the hours it touched to a folder of its own. Readers take
the newest of each hour and join what goes on in the next one.

Offsets and state lie in the checkpoint. A micro-batch replayed after a failure writes the
same rows to the same folder, so a restart loses no event and counts none twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.dates import micros
from keelson.session import run_dir
from keelson.sources.store import materialize, read_if_exists
from keelson.sources.tables import SCHEMAS
from keelson.streaming.sales_feed import table_stream

GAP = dt.timedelta(minutes=30)
HOUR_SCHEMA = "user_id bigint, day date, hour int, parts array<struct<start: timestamp_ntz, end: timestamp_ntz, events: bigint>>, batch_id bigint"


def hours_of_events(events: DataFrame) -> DataFrame:
    """(user_id, day, hour, seen): a user's distinct events in an hour, as (ts, digest of all columns)."""
    row = F.md5(F.to_json(F.struct(*SCHEMAS["events"].fieldNames())))
    return (events.where("user_id IS NOT NULL AND ts IS NOT NULL")
            .groupBy("user_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
            .agg(F.collect_set(F.struct("ts", row.alias("digest"))).alias("seen")))


def hour_parts(hours: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """(user_id, day, hour, parts): the stretches of activity within each hour."""
    key = ["user_id", "day", "hour"]
    events = hours.select(*key, F.explode("seen.ts").alias("start")).withColumns({"end": F.col("start"), "events": F.lit(1)})
    parts = joined(events, key, gap).groupBy(*key)
    return parts.agg(F.collect_list(F.struct("start", "end", "events")).alias("parts"))


def joined(parts: DataFrame, key: list[str], gap: dt.timedelta) -> DataFrame:
    """Parts (start, end, events) of one ``key`` that lie at most ``gap`` apart as one."""
    order = Window.partitionBy(*key).orderBy("start")
    pause = micros(F.col("start")) - micros(F.lag("end").over(order))
    begins = F.coalesce(pause > gap // dt.timedelta(microseconds=1), F.lit(True))
    return (parts.withColumn("begins", begins).withColumn("part", F.count_if("begins").over(order)).groupBy(*key, "part")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")).drop("part"))


class SessionSink:
    """``foreachBatch`` sink of ``hours_of_events``: the activity of all hours as last written."""

    def __init__(self, spark: SparkSession, root: str, gap: dt.timedelta = GAP):
        self.spark, self.hours, self.gap = spark, f"{root}/hours", gap

    def __call__(self, hours: DataFrame, batch_id: int) -> None:
        materialize(hour_parts(hours, self.gap), f"{self.hours}/batch_id={batch_id}")

    def sessions(self) -> DataFrame:
        """(user_id, session_start, session_end, event_count) after the micro-batches so far.

        A user's rows are bounded by the calendar: a few for every hour.
        """
        written = read_if_exists(self.spark, self.hours, HOUR_SCHEMA)
        if written is None:
            written = self.spark.createDataFrame([], HOUR_SCHEMA)
        newest = written.groupBy("user_id", "day", "hour").agg(F.max_by("parts", "batch_id").alias("parts"))
        sessions = joined(newest.select("user_id", F.inline("parts")), ["user_id"], self.gap)
        return sessions.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                               F.col("events").alias("event_count"))


def run_activity_feed(spark: SparkSession, source_dir: str, root: str,
                      max_files_per_trigger: int | None = None) -> SessionSink:
    """Process every event file available in ``source_dir`` and stop (restartable)."""
    sink = SessionSink(spark, root)
    query = (hours_of_events(table_stream(spark, source_dir, "events", max_files_per_trigger))
             .writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions from the event stream: events at most 30 minutes apart, each counted once."""
    return run_activity_feed(spark, data_dir, run_dir(spark, "activity_feed")).sessions()


ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins FROM e),
s AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count FROM s GROUP BY user_id, session
"""
