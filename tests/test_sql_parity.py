"""Each job that has an SQL statement of its result must agree with it.

The SQL runs in DuckDB over the same parquet tables, registered as views named
after the tables; rows are compared as sorted multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tablewright.jobs import audits, cleaning, loading, profiling

TABLES = ("hr_feed", "hr_feed_lines", "dept_dim", "staff", "sales_figures", "support_scores")

CASES = {
    "audit_primary_keys": (audits.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    "audit_not_null": (audits.audit_not_null, audits.AUDIT_NOT_NULL_SQL),
    "audit_unique_names": (audits.audit_unique_names, audits.AUDIT_UNIQUE_NAMES_SQL),
    "audit_foreign_keys": (audits.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    "audit_range_checks": (audits.audit_range_checks, audits.AUDIT_RANGE_CHECKS_SQL),
    "headcount_by_department": (loading.headcount_by_department, loading.HEADCOUNT_BY_DEPARTMENT_SQL),
    "numeric_coercion": (cleaning.numeric_coercion, cleaning.NUMERIC_COERCION_SQL),
    "typed_key_collisions": (cleaning.typed_key_collisions, cleaning.TYPED_KEY_COLLISIONS_SQL),
    "staging_departments": (loading.staging_departments, loading.STAGING_DEPARTMENTS_SQL),
    "staging_sales_metrics": (loading.staging_sales_metrics, loading.STAGING_SALES_METRICS_SQL),
    "staging_support_metrics": (loading.staging_support_metrics, loading.STAGING_SUPPORT_METRICS_SQL),
    "truncate_to_int": (cleaning.truncate_to_int, cleaning.TRUNCATE_TO_INT_SQL),
    "whitespace_strip": (cleaning.whitespace_strip, cleaning.WHITESPACE_STRIP_SQL),
    "first_seen_distinct": (profiling.first_seen_distinct, profiling.FIRST_SEEN_DISTINCT_SQL),
    "conflicting_key_report": (profiling.conflicting_key_report, profiling.CONFLICTING_KEY_REPORT_SQL),
    "salary_summary": (profiling.salary_summary, profiling.SALARY_SUMMARY_SQL),
    "null_token_marking": (cleaning.null_token_marking, cleaning.NULL_TOKEN_MARKING_SQL),
    "exact_duplicate_removal": (cleaning.exact_duplicate_removal, cleaning.EXACT_DUPLICATE_REMOVAL_SQL),
    "first_row_per_raw_key": (cleaning.first_row_per_raw_key, cleaning.FIRST_ROW_PER_RAW_KEY_SQL),
    "department_allowlist_filter": (
        cleaning.department_allowlist_filter, cleaning.DEPARTMENT_ALLOWLIST_FILTER_SQL),
    "required_fields_filter": (cleaning.required_fields_filter, cleaning.REQUIRED_FIELDS_FILTER_SQL),
    "profile_shape": (profiling.profile_shape, profiling.PROFILE_SHAPE_SQL),
    "null_counts": (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    "null_counts_by_file": (profiling.null_counts_by_file, profiling.NULL_COUNTS_BY_FILE_SQL),
    "duplicate_row_count": (profiling.duplicate_row_count, profiling.DUPLICATE_ROW_COUNT_SQL),
    "duplicate_key_count": (profiling.duplicate_key_count, profiling.DUPLICATE_KEY_COUNT_SQL),
    "late_row_report": (profiling.late_row_report, profiling.LATE_ROW_REPORT_SQL),
    "first_rows": (profiling.first_rows, profiling.FIRST_ROWS_SQL),
    "first_date_strings": (profiling.first_date_strings, profiling.FIRST_DATE_STRINGS_SQL),
    "rating_value_counts": (profiling.rating_value_counts, profiling.RATING_VALUE_COUNTS_SQL),
    "non_numeric_count": (profiling.non_numeric_count, profiling.NON_NUMERIC_COUNT_SQL),
    "misplaced_measure_counts": (profiling.misplaced_measure_counts, profiling.MISPLACED_MEASURE_COUNTS_SQL),
    "money_cast": (cleaning.money_cast, cleaning.MONEY_CAST_SQL),
    "rating_range_nullify": (cleaning.rating_range_nullify, cleaning.RATING_RANGE_NULLIFY_SQL),
    "lower_bound_nullify": (cleaning.lower_bound_nullify, cleaning.LOWER_BOUND_NULLIFY_SQL),
    "ingest_row_numbering": (loading.ingest_row_numbering, loading.INGEST_ROW_NUMBERING_SQL),
    "salary_summary_by_department": (
        loading.salary_summary_by_department, loading.SALARY_SUMMARY_BY_DEPARTMENT_SQL),
    "department_salary_bands": (loading.department_salary_bands, loading.DEPARTMENT_SALARY_BANDS_SQL),
}


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(int(value)))
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        return (1, "nan" if math.isnan(f) else f"{f:.6g}")
    if isinstance(value, (dt.datetime, dt.date)):
        return (2, value.isoformat())
    return (3, str(value))


def _rows(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, data_dir)
    want_rel = duck(data_dir).sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in want_rel.columns]
    assert _rows(got.collect()) == _rows(want_rel.fetchall())
