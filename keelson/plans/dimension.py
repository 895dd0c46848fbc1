"""Employee dimension jobs: staging checks, staging refresh, the type 2 loads and reports on them.

The feed ``employee_snapshots`` holds full monthly extracts of the HR system; every
distinct ``snapshot_ts`` is one batch. Loads write to a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they committed. Reports on the
dimension compute its versions from the feed and write nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.dates import wall_clock
from keelson.operators import scd
from keelson.operators.keys import with_row_numbers
from keelson.session import run_dir
from keelson.sources.store import VersionedTable
from keelson.sources.tables import DIMENSION_SCHEMA, STAGING_SCHEMA, read_table

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
VERSION_COLUMNS = list(scd.VERSION_COLUMNS)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_snapshots")


def _first_batches(feed: DataFrame, n: int) -> list[dt.datetime]:
    return [r[0] for r in feed.select("snapshot_ts").distinct()
            .orderBy("snapshot_ts").limit(n).collect()]


def _batch(feed: DataFrame, ts: dt.datetime) -> DataFrame:
    return feed.where(F.col("snapshot_ts") == wall_clock(ts))


def _newest_snapshot(feed: DataFrame) -> DataFrame:
    """Rows of the latest snapshot; the bound is a scalar subquery, so no driver round trip."""
    newest = feed.agg(F.max("snapshot_ts")).scalar()
    return feed.where(F.col("snapshot_ts") == newest)


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with the hash of its tracked columns (dirty rows included)."""
    return scd.with_row_hash(_feed(spark, data_dir), name="new_row_hash")


def staging_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ids that are NULL or repeated within a snapshot, with total and distinct row counts."""
    feed = _feed(spark, data_dir)
    keys = ["snapshot_ts", "employee_id"]
    # Collapse identical rows first (map-side), then count per key: rows and distinct rows.
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(*keys).agg(F.sum("copies").alias("row_count"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("employee_id").isNull() | (F.col("row_count") > 1)).select(
        "snapshot_ts", "employee_id", F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"))


def _merged_batches(spark: SparkSession, data_dir: str, n: int, reinsert: bool = True) -> DataFrame:
    """The dimension after the first ``n`` snapshots, or after those there are."""
    feed, dim = _feed(spark, data_dir), None
    for ts in _first_batches(feed, n):
        clean, _ = scd.clean_batch(_batch(feed, ts).select(*STAGING_COLUMNS))
        dim = scd.merge(dim, clean, ts, reinsert) if dim else scd.initial_load(clean, ts)
    return dim or spark.createDataFrame([], DIMENSION_SCHEMA)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: the clean rows of the earliest snapshot, all current from that instant."""
    return _merged_batches(spark, data_dir, 1)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second snapshot merged into the dimension made from the first (full type 2 merge)."""
    return _merged_batches(spark, data_dir, 2)


def scd2_merge_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second snapshot merged as one MERGE statement does: a changed key is only closed.

    Keys whose tracked columns changed end at the second snapshot and have no current
    version until they are staged again; new keys are inserted.
    """
    return _merged_batches(spark, data_dir, 2, reinsert=False)


def load_dimension(spark: SparkSession, data_dir: str, reinsert: bool = True,
                   root: str | None = None) -> scd.DimensionLoader:
    """Run the incremental loader over the whole snapshot feed; returns the loader.

    Loads into a fresh folder, or resumes the load under ``root``.
    """
    loader = scd.DimensionLoader(spark, root or run_dir(spark, "employee_dimension"), reinsert)
    loader.declare()
    return scd.load_feed(loader, _feed(spark, data_dir))


def employee_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshots, in time order, loaded into a type 2 dimension keeping every version."""
    return load_dimension(spark, data_dir, reinsert=True).read().select(*VERSION_COLUMNS)


def employee_dimension_load_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same load where a changed key is only closed and re-inserted at its next staging."""
    return load_dimension(spark, data_dir, reinsert=False).read().select(*VERSION_COLUMNS)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free identity numbers for every version, in order of start_date then employee_id."""
    dim = scd.feed_versions(_feed(spark, data_dir))
    numbered = with_row_numbers(dim.select("employee_id", "start_date"),
                                ["start_date", "employee_id"], name="dim_id")
    return numbered.select("dim_id", "employee_id", "start_date")


def staging_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staging table's contents with the newest snapshot, rows as they are."""
    staging = VersionedTable(spark, run_dir(spark, "stg_employee"), STAGING_SCHEMA)
    staging.replace(_newest_snapshot(_feed(spark, data_dir)).select(*STAGING_COLUMNS),
                    label="newest snapshot")
    return staging.read()


def promote_analysts(stage: DataFrame) -> DataFrame:
    """Set job_title 'Senior Analyst' and salary 65000.00 where job_title is exactly 'Analyst'."""
    match = F.coalesce(F.col("job_title") == F.lit("Analyst"), F.lit(False))
    return stage.withColumns({
        "job_title": F.when(match, F.lit("Senior Analyst")).otherwise(F.col("job_title")),
        "salary": F.when(match, F.lit(65000).cast("decimal(10,2)")).otherwise(F.col("salary")),
    })


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the staging table in place before a merge: every 'Analyst' is promoted."""
    staging = VersionedTable(spark, run_dir(spark, "stg_employee"), STAGING_SCHEMA)
    staging.replace(_newest_snapshot(_feed(spark, data_dir)).select(*STAGING_COLUMNS), "loaded")
    staging.replace(promote_analysts(staging.read()), "analysts promoted")
    return staging.read()


def dimension_as_of(versions: DataFrame, facts: DataFrame, key: str, instant) -> DataFrame:
    """Attach to every fact row the version of its key valid at ``instant`` (left join).

    An equi-join on the key plus the validity interval: each fact meets only the few
    versions of its own key, so the cost stays linear.
    """
    v = versions.select(F.col(key).alias("_v_key"), "start_date", "end_date",
                        *[c for c in versions.columns if c not in (key, "start_date", "end_date")])
    cond = ((facts[key] == v["_v_key"]) & (v["start_date"] <= instant)
            & (v["end_date"].isNull() | (instant < v["end_date"])))
    return facts.join(v, cond, "left")


def dimension_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every performance review with the department and job title valid on the review day."""
    dim = scd.feed_versions(_feed(spark, data_dir)).select("employee_id", "department_id", "job_title",
                                                          "start_date", "end_date")
    reviews = read_table(spark, data_dir, "evaluations").select(
        "evaluation_id", "employee_id", "evaluation_date")
    day = F.col("evaluation_date").cast("timestamp_ntz")
    joined = dimension_as_of(dim, reviews, "employee_id", day)
    return joined.select("evaluation_id", "employee_id", "evaluation_date",
                         "department_id", "job_title")


def headcount_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time headcount per department at every snapshot instant, from the dimension.

    Each version is expanded to the snapshot instants it covers, then counted; the list of
    instants is one value per batch.
    """
    feed = _feed(spark, data_dir)
    instants = scd.batch_instants(feed)
    dim = scd.feed_versions(feed).select("department_id", "start_date", "end_date")
    all_ts = F.array(*[wall_clock(t) for t in instants]).cast("array<timestamp_ntz>")
    covered = F.filter(all_ts, lambda t: (t >= F.col("start_date")) &
                       (F.col("end_date").isNull() | (t < F.col("end_date"))))
    return (dim.select("department_id", F.explode(covered).alias("snapshot_ts"))
            .groupBy("snapshot_ts", "department_id")
            .agg(F.count(F.lit(1)).alias("headcount")))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded change of department, with the old and the new department."""
    return transfers(scd.feed_versions(_feed(spark, data_dir)))


def transfers(dim: DataFrame) -> DataFrame:
    """Versions whose department differs (NULL counting as a value) from the key's previous version."""
    return changes(dim, "department_id", "from_department_id", "to_department_id")


def changes(dim: DataFrame, column: str, from_name: str, to_name: str) -> DataFrame:
    """Versions whose ``column`` differs (NULL counting as a value) from the key's previous version.

    The window runs over one key's versions, which are bounded by the number of batches.
    """
    w = Window.partitionBy("employee_id").orderBy("start_date")
    prev = dim.select("employee_id", "start_date", F.col(column).alias(to_name),
                      F.lag(column).over(w).alias(from_name), F.row_number().over(w).alias("n"))
    return prev.where((F.col("n") > 1) & ~F.col(to_name).eqNullSafe(F.col(from_name))) \
        .select("employee_id", F.col("start_date").alias("changed_at"), from_name, to_name)


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of salary recorded in the employee dimension, with the old and new salary."""
    return changes(scd.feed_versions(_feed(spark, data_dir)), "salary", "from_salary", "to_salary")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows the dimension load refused, counted per snapshot and reason."""
    refused = scd.feed_rejections(_feed(spark, data_dir))
    return refused.groupBy("batch_ts", "reason").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("employee_id").alias("distinct_ids"))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows the dimension load refused (NULL or conflicting employee_id), by batch."""
    return scd.feed_rejections(_feed(spark, data_dir))


# ---------------------------------------------------------------- results stated in SQL

# Staged rows a load refuses: NULL ids, and every row of an id staged twice with
# different values in one snapshot.
QUARANTINED_ROWS_SQL = """
WITH k AS (SELECT snapshot_ts, employee_id FROM (
             SELECT DISTINCT snapshot_ts, employee_id, full_name, department_id, job_title, salary
             FROM employee_snapshots WHERE employee_id IS NOT NULL)
           GROUP BY 1, 2 HAVING count(*) > 1)
SELECT snapshot_ts AS batch_ts, employee_id, full_name, department_id, job_title, salary, 'null key' AS reason
FROM employee_snapshots WHERE employee_id IS NULL
UNION ALL
SELECT s.snapshot_ts, s.employee_id, s.full_name, s.department_id, s.job_title, s.salary, 'conflicting key'
FROM employee_snapshots s JOIN k ON s.snapshot_ts = k.snapshot_ts AND s.employee_id = k.employee_id
"""

# The dimension stated declaratively: in each snapshot the clean rows (NULL ids dropped,
# copies once, conflicting ids left out) are hashed; a version starts wherever a key's
# hash differs from the one it had in its previous clean snapshot, and ends where the
# key's next version starts.
_DIMENSION_CTE = """
WITH d AS (SELECT DISTINCT snapshot_ts, employee_id, full_name, department_id, job_title, salary
           FROM employee_snapshots WHERE employee_id IS NOT NULL AND {batches}),
c AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY snapshot_ts, employee_id) = 1),
h AS (SELECT *, upper(sha1(coalesce(CAST(department_id AS VARCHAR), '') || '|' || coalesce(job_title, '')
             || '|' || coalesce(CAST(salary AS VARCHAR), ''))) AS row_hash FROM c),
v AS (SELECT *, lag(row_hash) OVER (PARTITION BY employee_id ORDER BY snapshot_ts) AS prev FROM h),
s AS (SELECT * FROM v WHERE prev IS DISTINCT FROM row_hash),
dim AS (SELECT employee_id, full_name, department_id, job_title, salary, row_hash,
               lead(snapshot_ts) OVER (PARTITION BY employee_id ORDER BY snapshot_ts) IS NULL AS is_current,
               snapshot_ts AS start_date,
               lead(snapshot_ts) OVER (PARTITION BY employee_id ORDER BY snapshot_ts) AS end_date FROM s)
"""
_FIRST_BATCHES = "snapshot_ts IN (SELECT DISTINCT snapshot_ts FROM employee_snapshots ORDER BY 1 LIMIT {n})"
_ALL_DIMENSION = _DIMENSION_CTE.format(batches="TRUE")

EMPLOYEE_DIMENSION_LOAD_SQL = _ALL_DIMENSION + "SELECT * FROM dim"
SCD2_MERGE_SQL = _DIMENSION_CTE.format(batches=_FIRST_BATCHES.format(n=2)) + "SELECT * FROM dim"
SCD2_INITIAL_LOAD_SQL = _DIMENSION_CTE.format(batches=_FIRST_BATCHES.format(n=1)) + "SELECT * FROM dim"
# The close-only merge of the second snapshot into the first, stated per key.
SCD2_MERGE_LITERAL_SQL = _DIMENSION_CTE.format(batches="TRUE") + """,
i AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS n
      FROM (SELECT DISTINCT snapshot_ts FROM employee_snapshots)),
b1 AS (SELECT h.* FROM h JOIN i ON h.snapshot_ts = i.snapshot_ts WHERE i.n = 1),
b2 AS (SELECT h.* FROM h JOIN i ON h.snapshot_ts = i.snapshot_ts WHERE i.n = 2)
SELECT b1.employee_id, b1.full_name, b1.department_id, b1.job_title, b1.salary, b1.row_hash,
       b2.employee_id IS NULL OR b2.row_hash = b1.row_hash AS is_current,
       b1.snapshot_ts AS start_date,
       CASE WHEN b2.row_hash <> b1.row_hash THEN b2.snapshot_ts END AS end_date
FROM b1 LEFT JOIN b2 ON b1.employee_id = b2.employee_id
UNION ALL
SELECT employee_id, full_name, department_id, job_title, salary, row_hash, TRUE,
       snapshot_ts, CAST(NULL AS TIMESTAMP)
FROM b2 WHERE employee_id NOT IN (SELECT employee_id FROM b1)
"""
SURROGATE_KEYS_SQL = _ALL_DIMENSION + """
SELECT row_number() OVER (ORDER BY start_date, employee_id) AS dim_id, employee_id, start_date FROM dim
"""
DIMENSION_AS_OF_LOOKUP_SQL = _ALL_DIMENSION + """
SELECT e.evaluation_id, e.employee_id, e.evaluation_date, v.department_id, v.job_title
FROM evaluations e LEFT JOIN dim v ON v.employee_id = e.employee_id
 AND v.start_date <= CAST(e.evaluation_date AS TIMESTAMP)
 AND (v.end_date IS NULL OR CAST(e.evaluation_date AS TIMESTAMP) < v.end_date)
"""
HEADCOUNT_BY_SNAPSHOT_SQL = _ALL_DIMENSION + """
SELECT t.snapshot_ts, v.department_id, count(*) AS headcount
FROM (SELECT DISTINCT snapshot_ts FROM employee_snapshots) t
JOIN dim v ON v.start_date <= t.snapshot_ts AND (v.end_date IS NULL OR t.snapshot_ts < v.end_date)
GROUP BY 1, 2
"""
DEPARTMENT_TRANSFERS_SQL = _ALL_DIMENSION + """
SELECT employee_id, changed_at, from_department_id, to_department_id FROM (
  SELECT employee_id, start_date AS changed_at, department_id AS to_department_id,
         lag(department_id) OVER (PARTITION BY employee_id ORDER BY start_date) AS from_department_id,
         row_number() OVER (PARTITION BY employee_id ORDER BY start_date) AS n FROM dim)
WHERE n > 1 AND from_department_id IS DISTINCT FROM to_department_id
"""
SALARY_CHANGES_SQL = _ALL_DIMENSION + """
SELECT employee_id, changed_at, from_salary, to_salary FROM (
  SELECT employee_id, start_date AS changed_at, salary AS to_salary,
         lag(salary) OVER (PARTITION BY employee_id ORDER BY start_date) AS from_salary,
         row_number() OVER (PARTITION BY employee_id ORDER BY start_date) AS n FROM dim)
WHERE n > 1 AND from_salary IS DISTINCT FROM to_salary
"""
QUARANTINE_SUMMARY_SQL = "WITH q AS (" + QUARANTINED_ROWS_SQL + """)
SELECT batch_ts, reason, count(*) AS row_count, count(DISTINCT employee_id) AS distinct_ids
FROM q GROUP BY 1, 2
"""
ROW_HASH_SQL = """
SELECT *, upper(sha1(coalesce(CAST(department_id AS VARCHAR), '') || '|' || coalesce(job_title, '')
       || '|' || coalesce(CAST(salary AS VARCHAR), ''))) AS new_row_hash FROM employee_snapshots
"""
STAGING_KEY_CHECK_SQL = """
SELECT snapshot_ts, employee_id, CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows FROM (
  SELECT snapshot_ts, employee_id, full_name, department_id, job_title, salary, count(*) AS c
  FROM employee_snapshots GROUP BY ALL)
GROUP BY snapshot_ts, employee_id HAVING employee_id IS NULL OR sum(c) > 1
"""
STAGING_SNAPSHOT_REFRESH_SQL = """
SELECT employee_id, full_name, department_id, job_title, salary FROM employee_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM employee_snapshots)
"""
UPDATE_WHERE_SQL = """
SELECT employee_id, full_name, department_id,
       CASE WHEN job_title = 'Analyst' THEN 'Senior Analyst' ELSE job_title END AS job_title,
       CASE WHEN job_title = 'Analyst' THEN CAST(65000 AS DECIMAL(10,2)) ELSE salary END AS salary
FROM employee_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM employee_snapshots)
"""


# ---------------------------------------------------------------- staff movements

def workforce_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and department: headcount, joiners, leavers and transfers since the snapshot before.

    Every employee's presence in one snapshot is compared with the snapshots around it, and
    what it adds to its own and its earlier department is summed up.
    """
    staged = _feed(spark, data_dir)
    present = staged.where("employee_id IS NOT NULL").groupBy("snapshot_ts", "employee_id").agg(
        F.when((F.min("department_id") == F.max("department_id")) & (F.count("department_id") == F.count(F.lit(1))),
               F.min("department_id")).alias("department_id"))
    # One row per monthly extract, so numbering them in one task is cheap at any size of the feed.
    in_order = Window.orderBy("snapshot_ts")
    extracts = staged.select("snapshot_ts").distinct().select(
        "snapshot_ts", F.row_number().over(in_order).alias("at"), F.lead("snapshot_ts").over(in_order).alias("next_ts"))
    own = Window.partitionBy("employee_id").orderBy("at")
    stays = present.join(extracts, "snapshot_ts").select(
        "snapshot_ts", "next_ts", "at", "department_id",
        F.coalesce(F.lag("at").over(own) == F.col("at") - 1, F.lit(False)).alias("was_here"),
        F.lag("department_id").over(own).alias("earlier"),
        F.coalesce(F.lead("at").over(own) == F.col("at") + 1, F.lit(False)).alias("stays"))
    moved = F.col("was_here") & ~F.col("earlier").eqNullSafe(F.col("department_id"))
    counts = ["headcount", "joined", "left_count", "moved_in", "moved_out"]

    def change(when, ts: str, department: str, **counted):
        return F.when(when, F.struct(F.col(ts).alias("snapshot_ts"), F.col(department).alias("department_id"), *[
            F.coalesce(counted.get(c, F.lit(False)), F.lit(False)).cast("long").alias(c) for c in counts]))

    later = F.col("at") > 1
    changes = F.array(
        change(later, "snapshot_ts", "department_id", headcount=F.lit(True), joined=~F.col("was_here"), moved_in=moved),
        change(later & moved, "snapshot_ts", "earlier", moved_out=F.lit(True)),
        change(~F.col("stays") & F.col("next_ts").isNotNull(), "next_ts", "department_id", left_count=F.lit(True)))
    return (stays.select(F.explode(changes).alias("c")).where("c IS NOT NULL").select("c.*")
            .groupBy("snapshot_ts", "department_id").agg(*[F.sum(c).alias(c) for c in counts]))


WORKFORCE_TURNOVER_SQL = """
WITH p AS (SELECT snapshot_ts AS ts, employee_id AS e,
                  CASE WHEN count(DISTINCT coalesce(department_id, -1)) = 1 THEN min(department_id) END AS d
           FROM employee_snapshots WHERE employee_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT ts, lag(ts) OVER (ORDER BY ts) AS before
      FROM (SELECT DISTINCT snapshot_ts AS ts FROM employee_snapshots)),
n AS (SELECT t.ts, p.e, p.d FROM t JOIN p ON p.ts = t.ts WHERE before IS NOT NULL),
b AS (SELECT t.ts, p.e, p.d FROM t JOIN p ON p.ts = t.before),
x AS (SELECT coalesce(n.ts, b.ts) AS ts, n.e AS ne, n.d AS nd, b.e AS be, b.d AS bd
      FROM n FULL JOIN b ON n.ts = b.ts AND n.e = b.e),
c AS (SELECT ts, nd AS d, 1 AS h, CASE WHEN be IS NULL THEN 1 ELSE 0 END AS j, 0 AS l,
             CASE WHEN be IS NOT NULL AND nd IS DISTINCT FROM bd THEN 1 ELSE 0 END AS i, 0 AS o
      FROM x WHERE ne IS NOT NULL
      UNION ALL SELECT ts, bd, 0, 0, CASE WHEN ne IS NULL THEN 1 ELSE 0 END, 0, CASE WHEN ne IS NULL THEN 0 ELSE 1 END
      FROM x WHERE be IS NOT NULL AND (ne IS NULL OR nd IS DISTINCT FROM bd))
SELECT ts AS snapshot_ts, d AS department_id, CAST(sum(h) AS BIGINT) AS headcount, CAST(sum(j) AS BIGINT) AS joined,
       CAST(sum(l) AS BIGINT) AS left_count, CAST(sum(i) AS BIGINT) AS moved_in, CAST(sum(o) AS BIGINT) AS moved_out
FROM c GROUP BY 1, 2
"""
