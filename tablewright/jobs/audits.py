"""Constraint audits of the published staging snapshot.

Parquet does not enforce keys, checks or references, so each constraint is a
query returning its violating rows. Key checks are map-side combined group
counts; reference checks are anti joins against the distinct parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs._io import DEPT_DIM, SALES, STAFF, SUPPORT, published
from tablewright.operators import audit

# Primary key of each published table.
TABLE_KEYS = {DEPT_DIM: "department_id", STAFF: "employee_id", SALES: "employee_id", SUPPORT: "employee_id"}

# Mandatory columns: (table, column).
NOT_NULL = ((DEPT_DIM, "department_name"), (STAFF, "name"))


def range_rules() -> dict[str, dict]:
    """Check rules per table; a rule that evaluates to NULL passes."""
    c = F.col
    return {
        STAFF: {
            "age_range": (c("age") > 0) & (c("age") < 100),
            "experience_range": c("years_of_experience") >= 0,
            "salary_range": c("salary") >= 0,
            "rating_range": c("performance_rating").between(1, 5),
        },
        SALES: {"sales_range": c("total_sales") >= 0},
        SUPPORT: {"rating_range": c("support_rating").between(1, 5)},
    }


# (child table, child column, parent table, parent column, rule).
REFERENCES = (
    (STAFF, "department_id", DEPT_DIM, "department_id", "department_fk"),
    (SALES, "employee_id", STAFF, "employee_id", "employee_fk"),
    (SUPPORT, "employee_id", STAFF, "employee_id", "employee_fk"),
)


def primary_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.union_all([audit.audit_primary_key(tables[t], t, k) for t, k in TABLE_KEYS.items()])


def not_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.union_all([audit.audit_not_null(tables[t], t, col, TABLE_KEYS[t]) for t, col in NOT_NULL])


def unique_name_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.audit_unique(tables[DEPT_DIM], "department_name").select(
        "department_name", F.col("rows").cast("bigint")
    )


def range_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.union_all(
        [audit.audit_checks(tables[t], t, rules, TABLE_KEYS[t]) for t, rules in range_rules().items()]
    )


def foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.union_all([
        audit.audit_foreign_key(tables[child], tables[parent], ccol, pcol, child, rule, TABLE_KEYS[child])
        for child, ccol, parent, pcol, rule in REFERENCES
    ])


def all_audits(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every constraint as (table_name, rule, row_key)."""
    cols = ("table_name", "rule", "row_key")
    names = unique_name_audit(tables).select(
        F.lit(DEPT_DIM).alias("table_name"), F.lit("unique_name").alias("rule"),
        F.lit(None).cast("bigint").alias("row_key"),
    )
    return audit.union_all([
        primary_key_audit(tables).select(*cols),
        not_null_audit(tables).select(*cols),
        range_audit(tables).select(*cols),
        foreign_key_audit(tables).select(*cols),
        names,
    ])


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and NULL keys of the published tables."""
    return primary_key_audit(published(spark, data_dir))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing a mandatory value."""
    return not_null_audit(published(spark, data_dir))


def audit_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names used by more than one dimension row."""
    return unique_name_audit(published(spark, data_dir))


def audit_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and range rule it breaks."""
    return range_audit(published(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference has no parent."""
    return foreign_key_audit(published(spark, data_dir))


def staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staging audits in one violation table; empty when every constraint holds."""
    return all_audits(published(spark, data_dir))


# What some of the audits above return, stated in SQL over the published tables.

AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'primary_key_repeat' AS rule, CAST({k} AS BIGINT) AS row_key, "
    f"count(*) AS rows FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1 UNION ALL "
    f"SELECT '{t}', 'primary_key_null', CAST(NULL AS BIGINT), 1 FROM {t} WHERE {k} IS NULL"
    for t, k in TABLE_KEYS.items()
)

AUDIT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'not_null:{col}' AS rule, CAST({TABLE_KEYS[t]} AS BIGINT) AS row_key "
    f"FROM {t} WHERE {col} IS NULL"
    for t, col in NOT_NULL
)

AUDIT_UNIQUE_NAMES_SQL = (
    f"SELECT department_name, count(*) AS rows FROM {DEPT_DIM} WHERE department_name IS NOT NULL "
    "GROUP BY department_name HAVING count(*) > 1"
)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{rule}' AS rule, CAST(c.employee_id AS BIGINT) AS row_key, "
    f"CAST(c.{col} AS BIGINT) AS missing_ref FROM {child} c WHERE c.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol, rule in REFERENCES
)

# Each range rule as (table, rule, failing condition); NULL values pass.
_RANGE_FAILS = (
    ("staff", "age_range", "NOT (age > 0 AND age < 100)"),
    ("staff", "experience_range", "years_of_experience < 0"),
    ("staff", "salary_range", "salary < 0"),
    ("staff", "rating_range", "NOT (performance_rating BETWEEN 1 AND 5)"),
    ("sales_figures", "sales_range", "total_sales < 0"),
    ("support_scores", "rating_range", "NOT (support_rating BETWEEN 1 AND 5)"),
)

AUDIT_RANGE_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST(employee_id AS BIGINT) AS row_key FROM {t} "
    f"WHERE coalesce({fails}, false)"
    for t, rule, fails in _RANGE_FAILS
)
