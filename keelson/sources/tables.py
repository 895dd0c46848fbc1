"""Declared schemas of the workforce, customer, sales and activity tables, and typed reads.

Every table is read with its declared schema rather than an inferred one, so that a
file written with a narrower or wider type is coerced (or rejected) at the scan, and
the planner sees the exact column types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType([
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", MONEY),
        T.StructField("gender", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("hire_end_date", T.DateType()),
        T.StructField("manager_id", T.LongType()),
    ]),
    "employee_snapshots": T.StructType([
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("salary", MONEY),
    ]),
    "projects": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
    ]),
    "evaluations": T.StructType([
        T.StructField("evaluation_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("evaluation_date", T.DateType()),
        T.StructField("evaluation_score", T.IntegerType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_amount", MONEY),
    ]),
    "product_sales": T.StructType([
        T.StructField("sales_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("quantity_sold", T.IntegerType()),
        T.StructField("order_amount", MONEY),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "payments": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", MONEY),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "follows": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("follower_id", T.LongType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
}

# The staging table of the employee dimension: one snapshot without its timestamp.
STAGING_SCHEMA = T.StructType([f for f in SCHEMAS["employee_snapshots"].fields
                               if f.name != "snapshot_ts"])

# The type 2 employee dimension.
DIMENSION_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("salary", MONEY),
    T.StructField("row_hash", T.StringType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``, by name and in order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
