"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.tables import read_table

FEED = "hr_feed"
FEED_LINES = "hr_feed_lines"
DEPT_DIM = "dept_dim"
STAFF = "staff"
SALES = "sales_figures"
SUPPORT = "support_scores"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)


def published(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published snapshot: departments, employees and the two metric tables."""
    return {name: read_table(spark, data_dir, name) for name in (DEPT_DIM, STAFF, SALES, SUPPORT)}
