"""Reports on user activity, over ``events``.

Constants ending in ``_SQL`` state the results in plain SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.dates import micros
from keelson.functions.numeric import rounded_ratio
from keelson.sources.tables import read_table

FUNNEL = ("signup", "view", "click", "purchase")


def soon_after(events: DataFrame, reached: DataFrame, within: dt.timedelta) -> DataFrame:
    """The rows of ``events`` (user_id, at) that have a row of ``reached`` before them, by at most ``within``.

    Times are whole microseconds. Both sides are dealt to stretches of time as long as
    ``within``, earlier steps also to the next stretch. So a user with a third of all events
    is spread over tasks, and only the last earlier step before an event has to be known.
    """
    limit = within // dt.timedelta(microseconds=1)
    stretch = F.floor(F.col("at") / limit)
    rows = (events.select("user_id", "at", stretch.alias("stretch"), F.lit(False).alias("earlier"))
            .unionByName(reached.select("user_id", "at", F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
                                        F.lit(True).alias("earlier"))))
    before = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(-limit, -1)
    return (rows.withColumn("led", F.max("earlier").over(before)).where("led AND NOT earlier").select("user_id", "at"))


def event_funnel(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = FUNNEL,
                 within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Users who reach each step, each within a day after the step before; other events may lie between."""
    events = (read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("event_type", "user_id", micros(F.col("ts")).alias("at")).distinct())
    reached = events.where(F.col("event_type") == steps[0]).select("user_id", "at")
    counts = reached.select(F.lit(1).alias("step"), "user_id")
    for number, step in enumerate(steps[1:], 2):
        reached = soon_after(events.where(F.col("event_type") == step), reached, within)
        counts = counts.unionByName(reached.select(F.lit(number).alias("step"), "user_id"))
    names = spark.createDataFrame(list(enumerate(steps, 1)), "step int, event_type string")
    users = F.coalesce("user_count", F.lit(0)).alias("user_count")
    counted = names.join(counts.groupBy("step").agg(F.count_distinct("user_id").alias("user_count")), "step", "left")
    before = F.lag("user_count").over(Window.orderBy("step"))  # over one row per step
    return counted.select("step", "event_type", users).withColumn(
        "percent_of_previous", rounded_ratio(F.col("user_count") * 100, before, 2, "decimal(5,2)"))


EVENT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s1 AS (SELECT user_id, ts FROM e WHERE event_type = 'signup'),
s2 AS (SELECT e.user_id, e.ts FROM e SEMI JOIN s1 ON e.user_id = s1.user_id AND s1.ts < e.ts AND e.ts <= s1.ts + INTERVAL 24 HOUR
       WHERE event_type = 'view'),
s3 AS (SELECT e.user_id, e.ts FROM e SEMI JOIN s2 ON e.user_id = s2.user_id AND s2.ts < e.ts AND e.ts <= s2.ts + INTERVAL 24 HOUR
       WHERE event_type = 'click'),
s4 AS (SELECT e.user_id, e.ts FROM e SEMI JOIN s3 ON e.user_id = s3.user_id AND s3.ts < e.ts AND e.ts <= s3.ts + INTERVAL 24 HOUR
       WHERE event_type = 'purchase'),
n AS (SELECT 1 AS step, 'signup' AS event_type, count(DISTINCT user_id) AS user_count FROM s1
      UNION ALL SELECT 2, 'view', count(DISTINCT user_id) FROM s2
      UNION ALL SELECT 3, 'click', count(DISTINCT user_id) FROM s3
      UNION ALL SELECT 4, 'purchase', count(DISTINCT user_id) FROM s4),
p AS (SELECT *, nullif(lag(user_count) OVER (ORDER BY step), 0) AS before FROM n)
SELECT step, event_type, user_count,
       CAST((user_count * 20000 + before) // (2 * before) AS DECIMAL(18,0)) / 100 AS percent_of_previous FROM p
"""


VALUE_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}  # others are numbers


def property_profile(events: DataFrame, column: str) -> DataFrame:
    """Names and value types at the top level of JSON objects in ``column``, with counts, shares and ranges.

    One more row, always there, counts the rows without a JSON object. A name repeated in one
    object counts once. An object with a name repeated deeper inside counts as broken.
    """
    text = F.col(column)
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1  # else there is text after the object
    entries = F.when(whole, F.map_entries(F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"})))
    parsed = events.select(entries.alias("entries"))
    names = F.transform("entries", lambda entry: entry["key"])
    first = F.filter("entries", lambda entry, i: F.array_position(names, entry["key"]) == i + 1)
    kind = F.split_part(F.split_part(F.schema_of_variant("entry.value"), F.lit("<"), F.lit(1)), F.lit("("), F.lit(1))
    types = F.create_map(*[F.lit(name) for pair in VALUE_TYPES.items() for name in pair])
    known = parsed.where("entries IS NOT NULL").select(F.explode(first).alias("entry")).select(
        F.col("entry.key").alias("property"), F.coalesce(F.element_at(types, kind), F.lit("number")).alias("value_type"),
        F.try_variant_get("entry.value", "$", "double").alias("number"))
    number = F.when(F.col("value_type") == "number", F.col("number"))
    found = known.groupBy("property", "value_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.min(number).alias("min_number"), F.max(number).alias("max_number"))
    without = parsed.agg(F.count_if(F.col("entries").isNull()).alias("event_count"))
    total = events.agg(F.count(F.lit(1))).scalar()
    return found.unionByName(without, allowMissingColumns=True).select(
        "property", "value_type", "event_count", rounded_ratio(F.col("event_count") * 100, total, 2, "decimal(5,2)").alias("share_percent"),
        "min_number", "max_number")


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free-form properties of events: which occur, with what types, how often and in what range."""
    return property_profile(read_table(spark, data_dir, "events"), "props")
