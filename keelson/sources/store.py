"""Writing tables to a shared folder: plain appends and replace-with-fallback snapshots.

Parquet folders cannot be changed in place, and overwriting a folder deletes the old
files before the new ones exist. ``VersionedTable`` therefore writes every new content
to a fresh sub-folder and then appends one row to a small commit log (itself a parquet
folder). Readers take the newest logged version, so a load that fails half-way leaves
the previous contents readable, and a log entry doubles as a record of what was loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The parquet folder at ``path``, or None if there is none; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append(df: DataFrame, path: str) -> None:
    """Append rows to a parquet folder; each job commits its files atomically."""
    df.write.mode("append").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a folder of this run in the shared folder) and read it back.

    For rows that must outlive the files they were computed from, such as partitions
    about to be overwritten by their own merge; the result survives the loss of
    executors, and retried tasks read the same rows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Declare an empty parquet table at ``path`` unless files already exist there."""
    if read_if_exists(spark, path, schema) is None:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


class CommitLog:
    """An append-only log of small commit records, kept as a parquet folder.

    Each commit appends one file, so the log of a table loaded once a day stays a few
    thousand rows. ``last()`` returns the newest record by ``order``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, order: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.order = order

    def read(self) -> DataFrame:
        found = read_if_exists(self.spark, self.path, self.schema)
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def last(self) -> dict | None:
        row = self.read().orderBy(F.desc(self.order)).limit(1).collect()
        return row[0].asDict() if row else None

    def append(self, record: dict) -> None:
        self.append_all([record])

    def append_all(self, records: list[dict]) -> None:
        """Append several records as one file (they commit together)."""
        rows = [tuple(r[f] for f in self.schema.fieldNames()) for r in records]
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    """A table whose contents are replaced as a whole, one committed version at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    @property
    def commits(self) -> CommitLog:
        return CommitLog(self.spark, self.log_path, LOG_SCHEMA, "version")

    def log(self) -> DataFrame:
        """The commit log: one row per committed version."""
        return self.commits.read()

    def latest(self) -> tuple[int, str, str] | None:
        """(version, path, label) of the newest committed version, or None."""
        row = self.commits.last()
        return (row["version"], row["path"], row["label"]) if row else None

    def read(self, head: tuple | None = None) -> DataFrame:
        """Contents of the newest committed version (empty with the schema if none).

        ``head`` may pass a (version, path, label) already known to the caller.
        """
        head = head or self.latest()
        if head is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(head[1])

    def replace(self, df: DataFrame, label: str = "", head: tuple | None = None) -> tuple:
        """Write ``df`` as the next version and commit it; returns the new (version, path, label).

        ``head`` may pass the current (version, path, label) already known to the caller.
        """
        head = head or self.latest()
        version = 1 if head is None else head[0] + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self.commits.append({"version": version, "path": path, "label": label,
                             "committed_at": dt.datetime.now()})
        return version, path, label
