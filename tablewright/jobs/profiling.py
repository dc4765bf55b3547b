"""Profiling jobs over the raw feed: the questions a person asks of a raw
table before cleaning it. Each answer is a small aggregate computed on the
executors; nothing but the report rows reaches the driver."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import to_number
from tablewright.jobs import _sql
from tablewright.jobs._io import feed
from tablewright.operators import profile
from tablewright.operators.lateness import late_rows
from tablewright.operators.quantiles import summary_stats
from tablewright.plans import report
from tablewright.plans.cleaning import mark_feed
from tablewright.plans.profile_store import profile_report, store_profiles
from tablewright.sources.workspace import workspace
from tablewright.spec import EMPLOYEE_SPEC as S


def _marked(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_feed(feed(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw table and the number of its columns (row id plus data fields)."""
    return profile.profile_shape(feed(spark, data_dir), [S.order, *S.columns])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or a missing marker) per data field."""
    return profile.missing_counts(_marked(spark, data_dir), S.columns)


def null_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per source file and data field, with the file's row count."""
    return profile.missing_counts_by(_marked(spark, data_dir), S.columns, "source_file")


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after rows submitted later than them, with their delay."""
    late = late_rows(feed(spark, data_dir), S.order, "submitted_at", "source_file")
    return late.withColumnRenamed("late_in_group", "file_late_rows")


LATE_ROW_REPORT_SQL = """
WITH seen AS (
    SELECT load_id, source_file, submitted_at,
        max(submitted_at) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM hr_feed)
SELECT load_id, source_file, submitted_at, date_diff('microsecond', submitted_at, latest) / 1e6 AS delay_seconds,
    count(*) OVER (PARTITION BY source_file) AS file_late_rows
FROM seen WHERE latest > submitted_at
"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row in all data fields."""
    return profile.duplicate_count(_marked(spark, data_dir), S.columns)


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per raw key text (rows minus distinct keys, NULL one key)."""
    return profile.duplicate_count(_marked(spark, data_dir), [S.key])


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type of each raw column, read from the schema only."""
    return profile.column_types(feed(spark, data_dir))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw rows in arrival order."""
    raw = feed(spark, data_dir).select(S.order, *S.columns)
    return profile.head_rows(raw, S.order, 5)


def first_date_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty distinct joining-date texts, to reveal their formats."""
    return profile.first_distinct(_marked(spark, data_dir), S.date_column, S.order, 20)


def format_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every way in which the feed writes its dates and numbers, and how many such values cleaning loses."""
    parsers = {S.date_column: parse_date(S.date_column, S.date_formats), **{c: to_number(c) for c in S.numeric}}
    return profile.format_inventory(_marked(spark, data_dir), parsers, S.order)


def first_seen_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department and country texts, NULL included, in first-seen order."""
    return profile.first_seen_distinct(_marked(spark, data_dir), [S.category, "country"], S.order)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each rating text, most frequent first."""
    return profile.value_counts(_marked(spark, data_dir), ["performance_rating", "support_rating"])


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of the coerced salary."""
    num = feed(spark, data_dir).select(S.order, to_number("salary").alias("salary"))
    return summary_stats(num, "salary", tiebreak=S.order)


def non_numeric_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary values that are not plain numbers, missing ones included."""
    return profile.non_numeric_count(feed(spark, data_dir), "salary")


def misplaced_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure texts found on rows of a department that does not own the measure."""
    routes = [(owner, measure) for owner, _table, measure in S.routes]
    return profile.misplaced_measures(_marked(spark, data_dir), S.category, routes)


def parse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank values that parsing turned into NULL, per parsed column."""
    parsers = {S.date_column: parse_date(S.date_column, S.date_formats)}
    parsers.update({c: to_number(c) for c in S.numeric})
    return profile.parse_losses(_marked(spark, data_dir), parsers)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct non-NULL texts per data field."""
    return profile.approx_distinct(_marked(spark, data_dir), S.columns, rsd=0.02)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys holding at least 0.1% of the non-NULL key rows."""
    return profile.frequent_values(feed(spark, data_dir), S.key, min_share=0.001)


def feed_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of every export file and of the whole feed, from profiles that are stored once per file."""
    root = workspace(spark, "feed_profiles", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    return profile_report(store_profiles(spark, feed(spark, data_dir), root))


def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, min and max; sketch-based quartiles of the coerced salary."""
    return profile.approx_quartiles(feed(spark, data_dir), to_number("salary"), accuracy=10000)


def conflicting_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys whose rows disagree: row count, distinct variants, winning row."""
    m = _marked(spark, data_dir).where(F.col(S.key).isNotNull())
    return profile.conflicting_keys(m, S.key, S.columns, S.order)


def audit_type_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numbers too large for their staging type: one row per row and
    column, with the raw text. Integers truncate toward zero into int; money
    rounds to cents into decimal(12,2)."""
    from tablewright.functions.numbers import int_overflow, money_overflow

    raw = _marked(spark, data_dir)
    rules = {c: int_overflow(to_number(c)) for c in S.ints}
    rules.update({c: money_overflow(to_number(c)) for c in S.money})
    hits = F.array_compact(F.array(*[
        F.when(rule, F.struct(F.lit(c).alias("rule"), F.col(c).alias("value"))) for c, rule in rules.items()
    ]))
    return raw.select(F.col(S.order).cast("bigint").alias("row_key"), F.explode(hits).alias("__hit")).select(
        "row_key", "__hit.rule", "__hit.value"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiling answer about the raw feed as one (section, item, value)
    table: shape, missing values, duplicates, types, first rows, first-seen
    departments and countries, first date texts, rating frequencies, salary
    summary, non-numeric salaries and misplaced measures."""
    return report.quality_report(feed(spark, data_dir))

# What some of the jobs above return, stated in SQL over the raw table.

PROFILE_SHAPE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows, {len(S.columns) + 1} AS columns FROM hr_feed"

NULL_COUNTS_SQL = f"WITH m AS ({_sql.MARKED_FEED}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM m"
    for i, c in enumerate(S.columns)
)

NULL_COUNTS_BY_FILE_SQL = f"WITH m AS ({_sql.MARKED_FEED}) " + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing FROM m GROUP BY source_file"
    for c in S.columns
)

DUPLICATE_ROW_COUNT_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}) SELECT (SELECT count(*) FROM m) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_sql.FIELDS} FROM m)) AS duplicates"
)

DUPLICATE_KEY_COUNT_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}) SELECT (SELECT count(*) FROM m) - "
    "(SELECT count(*) FROM (SELECT DISTINCT employee_id FROM m)) AS duplicates"
)

FIRST_ROWS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY load_id) AS INT) AS position, load_id, {_sql.FIELDS} "
    "FROM hr_feed ORDER BY load_id LIMIT 5"
)

FIRST_DATE_STRINGS_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}), f AS (SELECT date_of_joining AS value, min(load_id) AS first_load_id "
    "FROM m GROUP BY date_of_joining) SELECT CAST(row_number() OVER (ORDER BY first_load_id) AS INT) AS position, "
    "value, first_load_id FROM f ORDER BY first_load_id LIMIT 20"
)

RATING_VALUE_COUNTS_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}), c AS ("
    "SELECT 'performance_rating' AS column_name, performance_rating AS value, count(*) AS count FROM m "
    "WHERE performance_rating IS NOT NULL GROUP BY 2 UNION ALL "
    "SELECT 'support_rating', support_rating, count(*) FROM m WHERE support_rating IS NOT NULL GROUP BY 2) "
    "SELECT column_name, value, count, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY count DESC, value) AS INT) AS position FROM c"
)

NON_NUMERIC_COUNT_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}) SELECT count(*) FILTER (WHERE ({_sql.number('salary')}) IS NULL) "
    "AS non_numeric FROM m"
)

MISPLACED_MEASURE_COUNTS_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}) "
    "SELECT 'total_sales' AS measure, total_sales AS value, count(*) AS count FROM m "
    "WHERE department IS DISTINCT FROM 'Sales' AND total_sales IS NOT NULL GROUP BY 2 UNION ALL "
    "SELECT 'support_rating', support_rating, count(*) FROM m "
    "WHERE department IS DISTINCT FROM 'Support' AND support_rating IS NOT NULL GROUP BY 2"
)

FIRST_SEEN_DISTINCT_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}), f AS ("
    "SELECT 'department' AS column_name, department AS value, min(load_id) AS first_load_id FROM m GROUP BY 2 "
    "UNION ALL SELECT 'country', country, min(load_id) FROM m GROUP BY 2) "
    "SELECT column_name, value, first_load_id, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY first_load_id) AS INT) AS position FROM f"
)

CONFLICTING_KEY_REPORT_SQL = (
    f"WITH m AS ({_sql.MARKED_FEED}), v AS (SELECT {_sql.FIELDS}, count(*) AS n, min(load_id) AS first "
    f"FROM m WHERE employee_id IS NOT NULL GROUP BY {_sql.FIELDS}) "
    "SELECT employee_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants, min(first) AS winner_load_id "
    "FROM v GROUP BY employee_id HAVING count(*) > 1"
)

SALARY_SUMMARY_SQL = (
    f"WITH x AS (SELECT {_sql.number('salary')} AS v FROM ({_sql.MARKED_FEED})) "
    "SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, "
    "max(v) AS max FROM x"
)
