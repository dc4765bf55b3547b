"""The raw and staging layers: tables with a lasting place, replaced in one step.

Each table has a folder of its own under its layer. Replacing its contents
publishes a new version there; readers see the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.publish import latest_version, publish_version, read_published
from tablewright.spec import FEED_COLUMNS

ROWS = "rows"

#: Layer, table and columns.
LAYER_TABLES = {
    ("sources", "raw_data"): ", ".join(["id bigint", *[f"{c} string" for c in FEED_COLUMNS]]),
    ("staging", "departments"): "department_id int, department_name string",
    ("staging", "employees"): (
        "employee_id int, name string, age int, department_id int, date_of_joining date, years_of_experience int, "
        "country string, salary decimal(12,2), performance_rating int"
    ),
    ("staging", "sales_metrics"): "employee_id int, total_sales decimal(12,2)",
    ("staging", "support_metrics"): "employee_id int, support_rating int",
}


def table_root(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def replace_table(spark: SparkSession, root: str, layer: str, table: str, rows: DataFrame, extra: dict | None = None) -> None:
    """Make ``rows`` the table's contents, creating layer and table if absent; a failure leaves the old contents."""
    publish_version(spark, table_root(root, layer, table), {ROWS: rows}, extra)


def current_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame | None:
    """The table's contents, or None if it was never created."""
    version = latest_version(spark, table_root(root, layer, table))
    return None if version is None else read_published(spark, table_root(root, layer, table), ROWS, version)


def reset_layers(spark: SparkSession, root: str) -> DataFrame:
    """Replace the tables of both layers with empty typed ones; list their columns and row counts before and after."""
    report = []
    for (layer, table), schema in LAYER_TABLES.items():
        old = current_table(spark, root, layer, table)
        before = 0 if old is None else old.count()
        replace_table(spark, root, layer, table, spark.createDataFrame([], schema))
        new = current_table(spark, root, layer, table)
        after = new.count()
        report += [(layer, table, i, name, kind, before, after) for i, (name, kind) in enumerate(new.dtypes, 1)]
    return spark.createDataFrame(
        report, "namespace string, table_name string, position int, column_name string, column_type string, rows_before bigint, rows_after bigint"
    )
