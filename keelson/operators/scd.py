"""Type 2 slowly changing dimension built on a row hash of the tracked columns.

A dimension holds one row per version of a business key: the staged columns, the
``row_hash`` of the tracked columns, ``is_current`` and the validity interval
``[start_date, end_date)``. A load compares each staged key's hash with its current
version and

* inserts a version when the key has no current version,
* does nothing when the hashes are equal (untracked columns such as ``full_name`` never
  make a version),
* closes the current version at ``as_of`` when they differ, and (``reinsert=True``)
  inserts the staged values as the new current version starting at the same instant.
  With ``reinsert=False`` the key is only closed and receives its new version the next
  time it is staged, which is what a single ``MERGE ... WHEN MATCHED THEN UPDATE`` /
  ``WHEN NOT MATCHED THEN INSERT`` statement does.

Keys that are not staged keep their current version. One batch is applied by a full
outer join between the current versions and the cleaned batch, shuffled on the key;
closed history never takes part in it. Several pending batches of the documented merge
are applied together by ``DimensionLoader.apply_all``: one shuffle on the key, and a
window over each key's few staged rows marks where its versions start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.dates import wall_clock
from keelson.functions.text import row_hash
from keelson.sources.store import CommitLog
from keelson.sources.tables import DIMENSION_SCHEMA, STAGING_SCHEMA, conform

KEY = "employee_id"
TRACKED = ("department_id", "job_title", "salary")
STAGED = tuple(f.name for f in STAGING_SCHEMA.fields)
VERSION_COLUMNS = tuple(f.name for f in DIMENSION_SCHEMA.fields)
CONFLICT_SLOTS = 1 << 18  # a power of two; all of them take 10 MB to broadcast

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("batch_ts", T.TimestampNTZType())] + list(STAGING_SCHEMA.fields)
    + [T.StructField("reason", T.StringType())])


def with_row_hash(df: DataFrame, tracked=TRACKED, name: str = "row_hash") -> DataFrame:
    """Add the change-detection hash of ``tracked`` to every row."""
    return df.withColumn(name, row_hash(*tracked))


def clean_batch(stage: DataFrame, key: str = KEY, columns=STAGED,
                batch: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (clean rows, rejected rows with a ``reason``).

    NULL keys are rejected; identical rows count once; a key staged with two different
    rows is rejected entirely. One aggregation per key decides both: the smallest and the
    largest row of a key are equal exactly when all its rows are identical. With
    ``batch`` naming a column, rows are cleaned per (batch, key) and the column is kept.

    Few keys conflict, so rows are first looked up in the slots that conflicting keys fall
    into, and only rows in such a slot are shuffled to find those to reject. The slots are
    broadcast; their number is fixed, however many keys there are.
    """
    group = ([batch] if batch else []) + [key]
    values = [c for c in columns if c not in group]
    row = F.struct(*[F.col(c) for c in values])
    identical = F.col("lo").eqNullSafe(F.col("hi"))

    def per_key(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col(key).isNotNull())
                .groupBy(*group).agg(F.min(row).alias("lo"), F.max(row).alias("hi")))

    keys = per_key(stage)
    clean = keys.where(identical).select(*group, "lo.*")
    slot = F.xxhash64(*group).bitwiseAND(CONFLICT_SLOTS - 1)
    slots = keys.where(~identical).select(slot.alias("_slot")).distinct()
    suspects = stage.join(F.broadcast(slots), slot == F.col("_slot"), "left_semi")
    conflicting = per_key(suspects).where(~identical).select(*group)
    rejected = (stage.where(F.col(key).isNull()).withColumn("reason", F.lit("null key"))
                .unionByName(suspects.join(conflicting, group, "left_semi")
                             .withColumn("reason", F.lit("conflicting key"))))
    kept = ([batch] if batch else []) + [c for c in columns if c != batch]
    return clean.select(*kept), rejected


def initial_load(stage_clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every clean staged row becomes a current version starting at ``as_of``."""
    return (with_row_hash(stage_clean)
            .withColumn("is_current", F.lit(True))
            .withColumn("start_date", wall_clock(as_of))
            .withColumn("end_date", F.lit(None).cast("timestamp_ntz"))
            .select(*VERSION_COLUMNS))


def _merge_rows(current: DataFrame, stage_clean: DataFrame, as_of: dt.datetime,
                reinsert: bool) -> DataFrame:
    """Versions produced by one batch: kept, closed and inserted rows, tagged by ``_kind``.

    ``current`` holds only current versions (one per key).
    """
    ts = wall_clock(as_of)
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in VERSION_COLUMNS])
    s = with_row_hash(stage_clean).select(*[F.col(x).alias(f"s_{x}") for x in STAGED + ("row_hash",)])
    j = c.join(s, F.col(f"c_{KEY}") == F.col(f"s_{KEY}"), "full_outer")
    has_c = F.col(f"c_{KEY}").isNotNull()
    has_s = F.col(f"s_{KEY}").isNotNull()
    changed = has_c & has_s & (F.col("c_row_hash") != F.col("s_row_hash"))
    insert = has_s & (~has_c | (changed if reinsert else F.lit(False)))

    def version(prefix: str, kind: str, is_current, end, start=None):
        fields = [F.col(f"{prefix}{x}").alias(x) for x in STAGED + ("row_hash",)]
        fields += [F.lit(is_current).alias("is_current"),
                   (start if start is not None else F.col("c_start_date")).alias("start_date"),
                   end.alias("end_date")]
        fields.append(F.lit(kind).alias("_kind"))
        return F.struct(*fields)

    null_end = F.lit(None).cast("timestamp_ntz")
    candidates = F.array(
        F.when(has_c & ~changed, version("c_", "current", True, F.col("c_end_date"))),
        F.when(changed, version("c_", "closed", False, ts)),
        F.when(insert, version("s_", "current", True, null_end, start=ts)),
    )
    return j.select(F.inline(F.filter(candidates, lambda v: v.isNotNull())))


def merge(dim: DataFrame, stage_clean: DataFrame, as_of: dt.datetime, reinsert: bool = True) -> DataFrame:
    """Apply one clean staged batch to a whole dimension; returns the new dimension."""
    history = dim.where(~F.col("is_current"))
    current = dim.where(F.col("is_current"))
    rows = _merge_rows(current, stage_clean, as_of, reinsert)
    return history.select(*VERSION_COLUMNS).unionByName(rows.select(*VERSION_COLUMNS))


# Every row a batch writes: versions (closed or current) and refused staged rows, with
# the instant of the batch and, for refused rows, the reason.
BATCH_ROW_SCHEMA = T.StructType(list(DIMENSION_SCHEMA.fields) + [
    T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])
STORED_SCHEMA = T.StructType(list(BATCH_ROW_SCHEMA.fields) + [
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("kind", T.StringType()),
])
COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class DimensionLoader:
    """Incremental, restartable loader of a type 2 dimension in a shared folder.

    Layout under ``root``:

    * ``batches/batch_seq=N/kind=closed/`` versions that batch N closed (final history);
    * ``batches/batch_seq=N/kind=current/`` the current versions after batch N;
    * ``batches/batch_seq=N/kind=rejected/`` staged rows that batch N refused;
    * ``_commits/`` one row per committed batch (sequence number and snapshot instant).

    ``apply`` applies one batch in one job; ``apply_all`` applies every pending batch in
    one job. Either way each batch's versions and refusals are written into its own
    folder (replaced if an earlier attempt failed before its commit; the content of batch
    N depends only on batches up to N) and only then is its commit row appended. Readers
    only see committed batches, a restart resumes after the last commit, and a batch
    whose instant is not after it is skipped, so no batch is ever applied twice. Closed
    versions are written once; current versions are read back from the files of the last
    committed batch, which also keeps every plan short.

    If rows of an applied batch turn up later, ``apply_all`` goes back to the state before it
    and applies again from there, under new sequence numbers. Their commit takes the place of
    all batches from that instant on.
    """

    def __init__(self, spark: SparkSession, root: str, reinsert: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reinsert = reinsert
        self.commits = CommitLog(spark, f"{self.root}/_commits", COMMIT_SCHEMA, "batch_seq")
        self._applied: list[dict] | None = None

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def applied(self) -> list[dict]:
        """The committed batches {"batch_seq", "batch_ts"} that count, in time order.

        A batch committed later replaces those of its instant and after.
        """
        if self._applied is None:
            self._applied = []
            for r in self.commits.read().where("batch_seq > 0").orderBy("batch_seq").collect():
                self._applied = [b for b in self._applied if b["batch_ts"] < r["batch_ts"]]
                self._applied.append({"batch_seq": r["batch_seq"], "batch_ts": r["batch_ts"]})
        return self._applied

    def state(self, before: dt.datetime | None = None) -> dict:
        """The last batch that counts, or the last one before an instant (sequence 0 if none)."""
        earlier = [b for b in self.applied() if before is None or b["batch_ts"] < before]
        return earlier[-1] if earlier else {"batch_seq": 0, "batch_ts": None}

    def _next_seq(self) -> int:
        last = self.commits.last()
        return 1 + (last["batch_seq"] if last else 0)

    def declare(self) -> None:
        """Create the empty dimension (commit 0) if it does not exist yet."""
        if self.commits.last() is None:
            self.commits.append({"batch_seq": 0, "batch_ts": None, "committed_at": dt.datetime.now()})
        self._applied = None

    def applied_through(self) -> dt.datetime | None:
        return self.state()["batch_ts"]

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.batches_path)

    def _kind(self, kind: str, seq: int) -> DataFrame:
        """Rows of ``kind`` written by batch ``seq`` (both are partition columns: pruned).

        A batch may write no rows of a kind (a close-only batch leaves no current version),
        so the table root is read with a filter rather than the kind's folder by name.
        """
        if seq == 0:
            return self.spark.createDataFrame([], BATCH_ROW_SCHEMA)
        stored = self._stored().where((F.col("batch_seq") == seq) & (F.col("kind") == kind))
        return stored.select(*BATCH_ROW_SCHEMA.fieldNames())

    def apply(self, batch: DataFrame, as_of: dt.datetime) -> bool:
        """Apply one staged batch taken at ``as_of``; False if it was already applied."""
        state = self.state()
        done = state["batch_ts"]
        if done is not None and as_of <= done:
            return False
        seq = self._next_seq()
        ts = wall_clock(as_of)
        clean, rejected = clean_batch(conform(batch, STAGING_SCHEMA))
        current = self._kind("current", state["batch_seq"]).select(*VERSION_COLUMNS)
        versions = (_merge_rows(current, clean, as_of, self.reinsert)
                    .withColumn("kind", F.when(F.col("_kind") == "closed", "closed").otherwise("current")))
        refused = rejected.withColumn("kind", F.lit("rejected"))
        rows = versions.unionByName(refused, allowMissingColumns=True).withColumn("batch_ts", ts)
        (rows.select(*BATCH_ROW_SCHEMA.fieldNames(), "kind")
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("kind").parquet(f"{self.batches_path}/batch_seq={seq}"))
        self.commits.append({"batch_seq": seq, "batch_ts": as_of, "committed_at": dt.datetime.now()})
        self._applied = None
        return True

    def apply_all(self, feed: DataFrame, ts_col: str = "snapshot_ts",
                  again_from: dt.datetime | None = None) -> int:
        """Apply every batch of ``feed`` after the last commit, in time order; returns how many.

        With ``again_from``, batches from that instant on are applied again, and ``feed`` must
        hold them whole.

        All pending batches are computed in one job, set-based, from each key's current
        version followed by its clean staged rows in time order (at most one per batch).
        The job writes the same per-batch folders as applying the batches one by one,
        then one commit row per batch is appended, so readers and restarts see the same
        states. One shuffle on the key serves all batches instead of one full outer join
        per batch.
        """
        state = self.state(before=again_from)
        done = state["batch_ts"]
        pending = feed if done is None else feed.where(F.col(ts_col) > wall_clock(done))
        instants = batch_instants(pending, ts_col)
        if not instants:
            return 0
        seqs = {ts: seq for seq, ts in enumerate(instants, self._next_seq())}
        staged = pending.select(F.col(ts_col).alias("_ts"), *[F.col(c) for c in STAGED])
        clean, rejected = clean_batch(staged, batch="_ts")
        seed = (self._kind("current", state["batch_seq"])
                .select(F.col("start_date").alias("_ts"), *STAGED, "row_hash"))
        if self.reinsert:
            versions = _versions_from_changes(seed.unionByName(with_row_hash(clean).select("_ts", *STAGED, "row_hash")))
        else:
            versions = _versions_close_only(_with_missing_hashes(
                seed.unionByName(clean.select("_ts", *STAGED), allowMissingColumns=True)))
        marks = F.array(*[F.struct(F.lit(n).alias("seq"), wall_clock(ts).alias("ts"))
                          for ts, n in seqs.items()])
        end = F.col("end_date")
        # Per version, the batches after which it is current and the one that closes it.
        current_in = F.transform(
            F.filter(marks, lambda b: (b["ts"] >= F.col("start_date")) & (end.isNull() | (b["ts"] < end))),
            lambda b: F.struct(b["seq"].alias("seq"), b["ts"].alias("ts"), F.lit("current").alias("kind")))
        closed_in = F.transform(
            F.filter(marks, lambda b: b["ts"] == end),
            lambda b: F.struct(b["seq"].alias("seq"), b["ts"].alias("ts"), F.lit("closed").alias("kind")))
        placed = versions.select(*STAGED, "row_hash", "start_date", "end_date",
                                 F.explode(F.concat(current_in, closed_in)).alias("_b"))
        is_current = F.col("_b.kind") == "current"
        as_versions = placed.select(
            *STAGED, "row_hash", is_current.alias("is_current"), "start_date",
            F.when(~is_current, F.col("end_date")).alias("end_date"),
            F.col("_b.ts").alias("batch_ts"), F.col("_b.seq").alias("batch_seq"), F.col("_b.kind").alias("kind"))
        seq_of = F.create_map(*[x for ts, n in seqs.items() for x in (wall_clock(ts), F.lit(n))])
        refused = (rejected.select(*STAGED, "reason", F.col("_ts").alias("batch_ts"))
                   .withColumn("batch_seq", F.element_at(seq_of, F.col("batch_ts")))
                   .withColumn("kind", F.lit("rejected")))
        out = as_versions.unionByName(refused, allowMissingColumns=True)
        (out.select(*BATCH_ROW_SCHEMA.fieldNames(), F.col("batch_seq").cast("int"), "kind")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_seq", "kind").parquet(self.batches_path))
        now = dt.datetime.now()
        self.commits.append_all([{"batch_seq": n, "batch_ts": ts, "committed_at": now}
                                 for ts, n in seqs.items()])
        self._applied = None
        return len(instants)

    def _sequence_numbers(self) -> list[int]:
        return [b["batch_seq"] for b in self.applied()]

    def read(self) -> DataFrame:
        """The committed dimension: closed history plus the current versions."""
        seq = self.state()["batch_seq"]
        if seq == 0:
            return self.spark.createDataFrame([], DIMENSION_SCHEMA)
        stored = self._stored()
        wanted = (((F.col("kind") == "closed") & F.col("batch_seq").isin(self._sequence_numbers()))
                  | ((F.col("kind") == "current") & (F.col("batch_seq") == seq)))
        return stored.where(wanted).select(*VERSION_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Staged rows refused by committed batches, with their batch instant and reason."""
        seq = self.state()["batch_seq"]
        if seq == 0:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        refused = self._stored().where((F.col("kind") == "rejected")
                                       & F.col("batch_seq").isin(self._sequence_numbers()))
        return refused.select(*QUARANTINE_SCHEMA.fieldNames())


def _with_missing_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by key, with the row hash of those that have none yet.

    A hash hardly compresses, so it is computed after the shuffle that brings a key's rows
    together. Not for windows over the keys: they would sort the hashes of larger partitions.
    """
    return rows.repartition(KEY).withColumn("row_hash", F.coalesce("row_hash", row_hash(*TRACKED)))


def _versions_from_changes(rows: DataFrame) -> DataFrame:
    """Versions of the documented merge from (``_ts``, staged columns, row_hash) rows.

    A version starts wherever a key's hash differs from its previous row's and ends where
    the key's next version starts: two windows over each key's few rows.
    """
    by_key = Window.partitionBy(KEY).orderBy("_ts")
    starts = (rows.withColumn("_prev", F.lag("row_hash").over(by_key))
              .where(~F.col("_prev").eqNullSafe(F.col("row_hash"))).drop("_prev"))
    return starts.select(*STAGED, "row_hash", F.col("_ts").alias("start_date"),
                         F.lead("_ts").over(by_key).alias("end_date"))


def _versions_close_only(rows: DataFrame) -> DataFrame:
    """Versions of the close-only merge from (``_ts``, staged columns, row_hash) rows.

    Per key, its rows in time order are folded with ``aggregate``: an open version stays
    open on an equal hash and is closed on a different one; a closed key opens a version
    with its next row. The list folded holds one row per batch of the key (bounded by the
    number of batches, never by the data), and the fold runs inside the JVM.
    """
    values = [c for c in STAGED if c != KEY]
    types = {f.name: f.dataType.simpleString() for f in STAGING_SCHEMA.fields}
    version_type = ("struct<" + ",".join(f"{c}:{types[c]}" for c in values)
                    + ",row_hash:string,start_date:timestamp_ntz,end_date:timestamp_ntz>")
    ordered = rows.groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("_ts", "row_hash", *values))).alias("_rows"))

    def version(acc, end):
        return F.struct(*[acc[c].alias(c) for c in values], acc["row_hash"].alias("row_hash"),
                        acc["start"].alias("start_date"), end.cast("timestamp_ntz").alias("end_date"))

    start = F.struct(F.lit(False).alias("open"), F.lit(None).cast("string").alias("row_hash"),
                     F.lit(None).cast("timestamp_ntz").alias("start"),
                     *[F.lit(None).cast(types[c]).alias(c) for c in values],
                     F.array().cast(f"array<{version_type}>").alias("out"))

    def step(acc, row):
        change = acc["open"] & (acc["row_hash"] != row["row_hash"])
        opening = ~acc["open"]
        return F.struct(
            (~change).alias("open"),
            F.when(opening, row["row_hash"]).otherwise(acc["row_hash"]).alias("row_hash"),
            F.when(opening, row["_ts"]).otherwise(acc["start"]).alias("start"),
            *[F.when(opening, row[c]).otherwise(acc[c]).alias(c) for c in values],
            F.when(change, F.array_append(acc["out"], version(acc, row["_ts"])))
            .otherwise(acc["out"]).alias("out"))

    def finish(acc):
        return F.when(acc["open"], F.array_append(acc["out"], version(acc, F.lit(None)))) \
            .otherwise(acc["out"])

    folded = ordered.select(KEY, F.explode(F.aggregate("_rows", start, step, finish)).alias("_v"))
    return folded.select(KEY, *[F.col(f"_v.{c}").alias(c) for c in values], "_v.row_hash",
                         "_v.start_date", "_v.end_date").select(*STAGED, "row_hash", "start_date", "end_date")


def _staged(feed: DataFrame, ts_col: str) -> DataFrame:
    return feed.select(F.col(ts_col).alias("_ts"), *STAGED)


def feed_versions(feed: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """The dimension that loading every snapshot of ``feed`` gives, computed without a load.

    For reports over history that no stored dimension covers: it needs one shuffle on the key
    and one per snapshot and key for cleaning, and writes nothing.
    """
    clean, _ = clean_batch(_staged(feed, ts_col), batch="_ts")
    versions = _versions_from_changes(with_row_hash(clean))
    return versions.withColumn("is_current", F.col("end_date").isNull()).select(*VERSION_COLUMNS)


def feed_rejections(feed: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """The staged rows that loading every snapshot of ``feed`` refuses, with batch instant and reason."""
    _, rejected = clean_batch(_staged(feed, ts_col), batch="_ts")
    return rejected.withColumnRenamed("_ts", "batch_ts").select(*QUARANTINE_SCHEMA.fieldNames())


def batch_instants(feed: DataFrame, ts_col: str = "snapshot_ts") -> list[dt.datetime]:
    """Distinct batch instants of a snapshot feed, in time order (one value per batch)."""
    return [r[0] for r in feed.select(ts_col).distinct().orderBy(ts_col).collect()]


def load_feed(loader: DimensionLoader, feed: DataFrame, ts_col: str = "snapshot_ts") -> DimensionLoader:
    """Apply every snapshot of ``feed`` in time order, skipping those already applied."""
    loader.apply_all(feed, ts_col)
    return loader
