"""Dimensional modelling: surrogate keys, lookups, subtype routing, joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dimension_build(df: DataFrame, column: str, order: str, key_name: str, name_col: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` keyed 1..k by first appearance.

    The values are grouped first (map-side combined), so only k rows remain;
    callers pass columns restricted to an allow-list, which bounds k, and the
    k rows are numbered in one small window.
    """
    firsts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(order).alias("__first"))
    return firsts.select(
        F.row_number().over(Window.orderBy("__first")).cast("int").alias(key_name),
        F.col(column).alias(name_col),
    )


def surrogate_lookup(df: DataFrame, dim: DataFrame, column: str, key_name: str, name_col: str) -> DataFrame:
    """Replace a name with its dimension key. The dimension is small by
    construction (bounded by an allow-list), so it is broadcast."""
    d = F.broadcast(dim.select(F.col(name_col).alias("__name"), F.col(key_name)))
    return df.join(d, F.col(column) == F.col("__name"), "inner").drop("__name")


def subtype_split(df: DataFrame, category: str, value: str, key: str, measure: str) -> DataFrame:
    """(key, measure) of the rows of one category; a NULL measure still yields a row."""
    return df.where(F.col(category) == value).select(key, measure)


def denormalize(
    employees: DataFrame,
    departments: DataFrame,
    subtypes: Sequence[tuple[DataFrame, str]],
    key: str = "employee_id",
    dept_key: str = "department_id",
    dept_name: str = "department_name",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Entity joined to its dimension (inner) and subtype tables (left).

    A NULL or unknown dimension key drops the row; repeated subtype keys
    multiply rows. Both left joins use the entity key, so Spark keeps one hash
    partitioning for the chain instead of shuffling the entity twice.
    """
    d = departments.select(F.col(dept_key).alias("__dk"), F.col(dept_name).alias("department"))
    out = employees.join(d, F.col(dept_key) == F.col("__dk"), "inner").drop("__dk")
    for table, measure in subtypes:
        t = table.select(F.col(key).alias("__sk"), F.col(measure))
        out = out.join(t, F.col(key) == F.col("__sk"), "left").drop("__sk")
    return out.select(*columns) if columns else out
