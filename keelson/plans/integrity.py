"""Checks across tables. Constants ending in ``_SQL`` state the results in plain SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table

# Referring column: column referred to.
REFERENCES = {
    "employees.department_id": "departments.department_id",
    "employee_snapshots.department_id": "departments.department_id",
    "employees.manager_id": "employees.employee_id",
    "employee_snapshots.employee_id": "employees.employee_id",
    "projects.employee_id": "employees.employee_id",
    "evaluations.employee_id": "employees.employee_id",
    "product_sales.product_id": "products.product_id",
    "customer_orders.customer_id": "customers.customer_id",
    "product_sales.customer_id": "customers.customer_id",
    "payments.customer_id": "customers.customer_id",
    "subscriptions.customer_id": "customers.customer_id",
    "follows.user_id": "customers.customer_id",
    "follows.follower_id": "customers.customer_id",
}


def orphaned_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that a table refers to but no row has, with the number of rows that hold them.

    Each referring column is reduced to its values on the map side; one join then checks all.
    """
    def values(column: str, name: str) -> DataFrame:
        table, column = column.split(".")
        return read_table(spark, data_dir, table).select(F.col(column).alias(name)).where(F.col(name).isNotNull())

    used = reduce(DataFrame.unionByName, [
        values(source, "missing_id").groupBy("missing_id").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(source).alias("reference"), F.lit(target).alias("target"), "missing_id", "row_count")
        for source, target in REFERENCES.items()])
    known = reduce(DataFrame.unionByName, [
        values(target, "missing_id").select(F.lit(target).alias("target"), "missing_id") for target in sorted(set(REFERENCES.values()))])
    return used.join(known, ["target", "missing_id"], "left_anti").select("reference", "missing_id", "row_count")


ORPHANED_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS reference, {column} AS missing_id, count(*) AS row_count FROM {table} "
    f"WHERE {column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL) GROUP BY {column}"
    for source, target in REFERENCES.items() for table, column in [source.split(".")] for other, key in [target.split(".")])
