"""Load jobs: raw CSV lines to the raw table, raw table to the staging
tables, staging tables to the wide dataset, and incremental inserts.

Jobs write beneath the session's shared checkpoint folder. The raw table has a
lasting place there, where every load publishes a new version; the other jobs
write into a fresh run folder. A failed run leaves earlier outputs readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import _sql
from tablewright.jobs._io import DEPT_DIM, SALES, STAFF, SUPPORT, feed, lines, published
from tablewright.operators.profile import value_bands
from tablewright.operators.quantiles import summary_stats
from tablewright.plans import load
from tablewright.plans.cleaning import clean_records
from tablewright.plans.fates import cleaning_funnel as funnel
from tablewright.plans.fates import row_fate as fates
from tablewright.plans.staging import normalize, quarantine_rows as quarantine, typed_rows, winners
from tablewright.sources import csv_lines
from tablewright.sources.workspace import new_run_dir, workspace
from tablewright.spec import EMPLOYEE_SPEC as S


def _staging(spark: SparkSession, data_dir: str, compat: bool = False):
    typed = typed_rows(clean_records(feed(spark, data_dir), compat=compat))
    return normalize(typed, compat=compat)


# Raw CSV lines -------------------------------------------------------------

def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines as all-text records bound by position, flagged when corrupt."""
    return csv_lines.csv_positional_scan(lines(spark, data_dir), S.columns)


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that do not hold exactly eleven fields."""
    return csv_lines.malformed_lines(lines(spark, data_dir), len(S.columns))


def ingest_row_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..n ids of the data lines in arrival order (file, then line)."""
    data = csv_lines.data_lines(lines(spark, data_dir)).select("line_id", "file_name", "line_no")
    return load.number_lines(data).select(F.col("id").cast("bigint").alias("id"), "line_id")


def raw_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV lines and replace the contents of the raw table."""
    return load.raw_feed_load(spark, lines(spark, data_dir), workspace(spark))


# Staging ------------------------------------------------------------------

def staging_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department dimension keyed 1..k in first-seen order."""
    return _staging(spark, data_dir).departments


def staging_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per employee key, first writer wins, with department keys."""
    return _staging(spark, data_dir).employees


def staging_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measure of each kept Sales employee."""
    return _staging(spark, data_dir).sales_metrics


def staging_support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support rating of each kept Support employee."""
    return _staging(spark, data_dir).support_metrics


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows set aside for broken constraints, with their raw fields."""
    return quarantine(typed_rows(clean_records(feed(spark, data_dir)), keep=("received",)))


def row_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage at which every raw row left the load, or published."""
    return fates(feed(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the load."""
    return funnel(feed(spark, data_dir))


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four staging tables and the quarantine as one version."""
    version = load.staging_refresh(spark, feed(spark, data_dir), new_run_dir(spark, "staging_refresh"))
    return load.refresh_counts(spark, version)


# Wide dataset ---------------------------------------------------------------

def final_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published snapshot into the wide dataset and export it as CSV."""
    t = published(spark, data_dir)
    numbered = load.final_dataset(t[STAFF], t[DEPT_DIM], t[SALES], t[SUPPORT])
    load.export_final_dataset(numbered, f"{new_run_dir(spark, 'final_dataset_export')}/final_dataset")
    return numbered


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, employees and measure coverage per department of the wide dataset."""
    t = published(spark, data_dir)
    wide = load.wide_rows(t[STAFF], t[DEPT_DIM], t[SALES], t[SUPPORT])
    return wide.groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_id").alias("employees"),
        F.count("total_sales").alias("with_sales"),
        F.count("support_rating").alias("with_support"),
    )


def staging_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each published table as a key-sorted CSV; report counts and key ranges."""
    t = published(spark, data_dir)
    keys = {DEPT_DIM: "department_id", STAFF: "employee_id", SALES: "employee_id", SUPPORT: "employee_id"}
    return load.export_tables(t, keys, new_run_dir(spark, "staging_csv_export"))


def employee_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load from the raw feed to the exported wide dataset."""
    return load.employee_elt(spark, feed(spark, data_dir), new_run_dir(spark, "employee_elt"))


def employee_elt_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load as originally coded, known defects included, for parity checks."""
    return load.employee_elt(spark, feed(spark, data_dir), new_run_dir(spark, "employee_elt_compat"), compat=True)


def salary_summary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics and headcount per department of the loaded wide dataset."""
    loaded = winners(typed_rows(clean_records(feed(spark, data_dir)))).select("employee_id", "department", "salary")
    stats = summary_stats(loaded, "salary", group_by=["department"], tiebreak="employee_id")
    heads = loaded.groupBy(F.col("department").alias("__d")).agg(F.count(F.lit(1)).alias("employees"))
    out = stats.join(heads, stats["department"].eqNullSafe(heads["__d"]), "inner")
    return out.select("department", "employees", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


# Width of the fixed salary bands of department_salary_bands.
SALARY_BAND_WIDTH = 20_000


def department_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per department in fixed 20,000-wide salary bands of the staging
    employees; a NULL salary has its own band. Sparse or far-off bands show
    salaries that pass the range rules but stand apart from their department."""
    st = _staging(spark, data_dir)
    d = st.departments.select("department_id", F.col("department_name").alias("department"))
    rows = st.employees.join(d, "department_id", "inner").select("department", "salary")
    return value_bands(rows, "salary", SALARY_BAND_WIDTH, ["department"], name="employees")


def incremental_staff_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new employees into a copy of the published employee table."""
    t = published(spark, data_dir)
    batch = load.staff_batch(feed(spark, data_dir), t[DEPT_DIM])
    target = f"{new_run_dir(spark, 'incremental_staff_load')}/staff"
    return load.incremental_insert(spark, target, batch, "employee_id", initial=t[STAFF])


# What some of the jobs above return, stated in SQL over the published tables.

HEADCOUNT_BY_DEPARTMENT_SQL = (
    f"SELECT department, count(*) AS rows, count(DISTINCT employee_id) AS employees, "
    f"count(total_sales) AS with_sales, count(support_rating) AS with_support FROM ({_sql.WIDE_ROWS}) "
    "GROUP BY department"
)

STAGING_DEPARTMENTS_SQL = (
    f"WITH a AS (SELECT department, min(load_id) AS first FROM ({_sql.TYPED}) WHERE accepted GROUP BY department) "
    "SELECT CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS department_id, department AS department_name FROM a"
)

# Data lines are every line but a file's first, minus lines of only white
# space; ids follow file name (byte order), then line number.
INGEST_ROW_NUMBERING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS id, line_id "
    "FROM hr_feed_lines WHERE line_no <> 1 AND NOT regexp_matches(line, '^[ \\t\\n\\x{0B}\\f\\r]*$')"
)

SALARY_SUMMARY_BY_DEPARTMENT_SQL = (
    f"WITH w AS (SELECT department, CAST(salary AS DOUBLE) AS v FROM ({_sql.WINNERS})) "
    "SELECT department, count(*) AS employees, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
    "min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    "quantile_cont(v, 0.75) AS p75, max(v) AS max FROM w GROUP BY department"
)

DEPARTMENT_SALARY_BANDS_SQL = (
    f"WITH w AS (SELECT department, floor(CAST(salary AS DOUBLE) / {SALARY_BAND_WIDTH}) * {SALARY_BAND_WIDTH} "
    f"AS band_start FROM ({_sql.WINNERS})) SELECT department, band_start, band_start + {SALARY_BAND_WIDTH} "
    "AS band_end, count(*) AS employees FROM w GROUP BY department, band_start"
)

STAGING_SALES_METRICS_SQL = (
    f"SELECT employee_id, sales AS total_sales FROM ({_sql.WINNERS}) WHERE department = 'Sales'"
)

STAGING_SUPPORT_METRICS_SQL = (
    f"SELECT employee_id, support AS support_rating FROM ({_sql.WINNERS}) WHERE department = 'Support'"
)
