"""Strict loads of single export files: all of a file or nothing of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.cleaning import clean_records
from tablewright.plans.publish import publish_version
from tablewright.plans.staging import normalize, typed_rows, winners
from tablewright.sources.workspace import checkpoint_root
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec


def strict_file_load(
    spark: SparkSession, feed: DataFrame, staging_root: str, file_col: str = "source_file", spec: FeedSpec = EMPLOYEE_SPEC
) -> DataFrame:
    """Load every file of ``feed`` on its own, in order of arrival; report on each.

    A file with a row that breaks a staging constraint publishes nothing. Any
    other replaces the published tables, so after the last one readers of
    ``staging_root`` find the tables of the last valid file. What a load
    publishes depends on its own file only; therefore all files are cleaned and
    checked in one job, and only the tables that stay are written. If no file is
    valid, the tables from before stay.

    Columns: the file, rows, violating_rows, first_violation (the lowest arrival
    id among these), published, employees, current (true for the file whose
    tables stay).
    """
    checkpoint_root(spark)
    within = (file_col,)
    typed = typed_rows(clean_records(feed, spec, within=within), spec, keep=within).checkpoint()
    broken = F.size("violations") > 0
    checked = typed.groupBy(file_col).agg(F.count_if(broken).alias("violating_rows"), F.min(F.when(broken, F.col(spec.order))).alias("first_violation"))
    loaded = winners(typed, spec, within).groupBy(file_col).agg(F.count(F.lit(1)).alias("employees"))
    files = feed.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"), F.min(spec.order).alias("__first"))
    known = files.join(checked, file_col, "left").join(loaded, file_col, "left").withColumn("published", F.coalesce(F.col("violating_rows") == 0, F.lit(True)))
    known = known.checkpoint()
    last = known.where("published").agg(F.max_by(file_col, "__first")).first()[0]
    if last is not None:
        tables = normalize(typed.where(F.col(file_col) == last).drop(file_col), spec).published()
        publish_version(spark, staging_root, tables, extra={file_col: last})
    return known.select(
        file_col, "rows", F.coalesce("violating_rows", F.lit(0)).alias("violating_rows"), "first_violation", "published",
        F.when(F.col("published"), F.coalesce("employees", F.lit(0))).otherwise(0).alias("employees"),
        F.col(file_col).eqNullSafe(F.lit(last)).alias("current"),
    )
