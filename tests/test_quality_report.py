"""The quality report agrees, section by section, with the single profiling jobs."""

from __future__ import annotations

import math

from tablewright.jobs import profiling


def _section(report_rows, name):
    return {r["item"]: r["value"] for r in report_rows if r["section"] == name}


def _close(text, number):
    if number is None:
        return text is None
    return math.isclose(float(text), float(number), rel_tol=1e-9, abs_tol=1e-9)


def test_report_matches_single_jobs(spark, odd_dir):
    rows = profiling.quality_report(spark, odd_dir).collect()
    shape = profiling.profile_shape(spark, odd_dir).first()
    assert _section(rows, "shape") == {"rows": str(shape["rows"]), "columns": str(shape["columns"])}

    missing = {r["column_name"]: str(r["missing"]) for r in profiling.null_counts(spark, odd_dir).collect()}
    assert _section(rows, "missing") == missing

    dup_rows = profiling.duplicate_row_count(spark, odd_dir).first()[0]
    assert _section(rows, "duplicate_rows") == {"rows": str(dup_rows)}

    dup_keys = profiling.duplicate_key_count(spark, odd_dir).first()[0]
    assert _section(rows, "duplicate_keys") == {"employee_id": str(dup_keys)}

    stats = profiling.salary_summary(spark, odd_dir).first().asDict()
    got = _section(rows, "salary_summary")
    assert set(got) == set(stats)
    assert all(_close(got[k], v) for k, v in stats.items())

    non_numeric = profiling.non_numeric_count(spark, odd_dir).first()[0]
    assert _section(rows, "non_numeric_salary") == {"salary": str(non_numeric)}

    dates = profiling.first_date_strings(spark, odd_dir).collect()
    assert _section(rows, "first_dates") == {
        str(r["position"]): (r["value"] if r["value"] is not None else "<NULL>") for r in dates
    }


def test_report_reads_rows_once_for_both_duplicate_counts(spark, odd_dir):
    plan = profiling.quality_report(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3  # single figures, duplicates and the first rows
