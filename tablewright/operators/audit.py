"""Constraint audits: each rule is a query that returns its violations.

Parquet tables do not enforce keys, checks or references, so the load runs
these queries before publishing and over published tables. Every audit
returns ``(table_name, rule, row_key, ...)`` rows; an empty result means the
constraint holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, and one row per NULL-key row."""
    k = F.col(key)
    repeats = (
        df.where(k.isNotNull()).groupBy(k.alias("row_key")).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.lit("primary_key_repeat").alias("rule"),
                F.col("row_key").cast("bigint").alias("row_key"), "rows")
    )
    nulls = df.where(k.isNull()).select(
        F.lit(table).alias("table_name"), F.lit("primary_key_null").alias("rule"),
        F.lit(None).cast("bigint").alias("row_key"), F.lit(1).cast("bigint").alias("rows"),
    )
    return repeats.unionByName(nulls)


def audit_not_null(df: DataFrame, table: str, column: str, row_key: str) -> DataFrame:
    """One row per row whose mandatory ``column`` is NULL."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(f"not_null:{column}").alias("rule"),
        F.col(row_key).cast("bigint").alias("row_key"),
    )


def audit_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by two or more rows, compared exactly."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def audit_checks(df: DataFrame, table: str, rules: dict[str, Column], row_key: str) -> DataFrame:
    """One row per row and broken rule; a rule passes when it is NULL, so a
    NULL value breaks no check. All rules are evaluated in one pass."""
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(r, F.lit(True)), F.lit(n)) for n, r in rules.items()]))
    return df.select(F.col(row_key).cast("bigint").alias("row_key"), F.explode(broken).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", "row_key"
    )


def audit_foreign_key(
    child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
    table: str, rule: str, row_key: str,
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    parents = parent.select(F.col(parent_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(
        parents, F.col(child_col) == F.col("__ref"), "left_anti"
    )
    return orphans.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.col(row_key).cast("bigint").alias("row_key"), F.col(child_col).cast("bigint").alias("missing_ref"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
