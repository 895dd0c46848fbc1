"""Helpers comparing a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["departments", "products", "employees", "employee_snapshots", "projects", "evaluations",
          "customers", "customer_orders", "product_sales", "payments", "subscriptions", "follows", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(value) -> str:
    """A canonical text form, so equal values of different Python types compare equal."""
    if value is None:
        return "NULL"
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float):
        if math.isnan(value):
            return "NULL"
        return f"{value:.9g}"
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in con.sql(sql).fetchall()]


def diff(df, con, sql: str) -> tuple[Counter, Counter, list[str], list[str]]:
    """(rows only in Spark, rows only in DuckDB, Spark columns, DuckDB columns)."""
    ours = Counter(spark_rows(df))
    rel = con.sql(sql)
    theirs = Counter(tuple(canon(v) for v in row) for row in rel.fetchall())
    return ours - theirs, theirs - ours, df.columns, rel.columns


def assert_same(df, con, sql: str) -> None:
    only_spark, only_duck, cols, dcols = diff(df, con, sql)
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in SQL, e.g. {list(only_duck)[:3]}")
