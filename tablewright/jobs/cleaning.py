"""Cleaning jobs over the raw feed: each step of the cleaning chain on its
own, and the chain as a whole. Every step is a projection or a map-side
combined aggregation, so it runs in one pass or one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import round_money, to_number, truncate_int
from tablewright.functions.text import strip_space, title_case
from tablewright.jobs import _sql
from tablewright.jobs._io import feed
from tablewright.operators.filters import (
    allowlist_filter,
    nullify_below_bound,
    nullify_outside_range,
    required_filter,
)
from tablewright.plans import cleaning
from tablewright.plans.staging import typed_key_collisions as collisions
from tablewright.plans.staging import typed_rows
from tablewright.spec import EMPLOYEE_SPEC as S

FEED_FIELDS = (S.order, *S.columns)

CLEAN_COLUMNS = (
    "load_id", "employee_id", "name", "age", "department", "date_of_joining",
    "years_of_experience", "country", "salary", "performance_rating",
    "total_sales", "support_rating",
)


def _marked(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mark_feed(feed(spark, data_dir))


def null_token_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty cells and missing-value markers become NULL in the data fields."""
    return _marked(spark, data_dir).select(*FEED_FIELDS)


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric texts as doubles; text that is not a plain number is NULL."""
    cols = [c for c in S.numeric if c != S.key] + [S.key]
    return feed(spark, data_dir).select(S.order, *[to_number(c).alias(c) for c in cols])


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced numbers truncated toward zero into ints; NULL when out of range."""
    cols = ("age", "years_of_experience", "performance_rating", "support_rating")
    return feed(spark, data_dir).select(S.order, *[truncate_int(to_number(c)).alias(c) for c in cols])


def money_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced salary and sales rounded to cents as money."""
    return feed(spark, data_dir).select(S.order, *[round_money(to_number(c)).alias(c) for c in S.money])


def date_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-format joining dates as dates; unreadable text is NULL."""
    return feed(spark, data_dir).select(
        S.order, parse_date(S.date_column, S.date_formats).alias(S.date_column)
    )


def whitespace_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country text without leading and trailing Unicode white space."""
    return _marked(spark, data_dir).select(S.order, strip_space("country").alias("country"))


def title_case_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped country text with each word's first letter upper case."""
    return _marked(spark, data_dir).select(S.order, title_case(strip_space("country")).alias("country"))


def country_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw country text, its standardized form and its row count."""
    counts = _marked(spark, data_dir).groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select("raw_country", title_case(strip_space("raw_country")).alias("standardized"), "rows")


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row of each group of rows equal in all data fields."""
    return cleaning.exact_duplicate_removal(_marked(spark, data_dir)).select(*FEED_FIELDS)


def first_row_per_raw_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row per raw key text, after exact-copy removal."""
    return cleaning.first_row_per_raw_key(_marked(spark, data_dir)).select(*FEED_FIELDS)


def department_allowlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose department is exactly one of the valid names."""
    return allowlist_filter(feed(spark, data_dir), S.category, S.allowed).select(*FEED_FIELDS)


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a key, a name and a department after marker handling."""
    return required_filter(_marked(spark, data_dir), S.required).select(*FEED_FIELDS)


def rating_range_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced ratings, NULL outside 1 to 5; every row kept."""
    nums = feed(spark, data_dir).select(S.order, *[to_number(c).alias(c) for c in S.ranges])
    return nullify_outside_range(nums, S.ranges)


def lower_bound_nullify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced age and salary, NULL for non-positive ages and negative salaries."""
    cols = [c for c, _b, _s in S.lower_bounds]
    nums = feed(spark, data_dir).select(S.order, *[to_number(c).alias(c) for c in cols])
    return nullify_below_bound(nums, S.lower_bounds)


def clean_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, validated and repaired rows before typing."""
    return cleaning.clean_records(feed(spark, data_dir)).select(*CLEAN_COLUMNS)


def typed_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows in staging types, each with its sorted list of broken rules."""
    return typed_rows(cleaning.clean_records(feed(spark, data_dir)))


def typed_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed keys reached from two or more distinct raw key texts."""
    return collisions(cleaning.clean_records(feed(spark, data_dir)))


# What some of the jobs above return, stated in SQL over the raw table.

NULL_TOKEN_MARKING_SQL = f"SELECT load_id, {_sql.FIELDS} FROM ({_sql.MARKED_FEED})"

EXACT_DUPLICATE_REMOVAL_SQL = (
    f"SELECT load_id, {_sql.FIELDS} FROM ({_sql.MARKED_FEED}) "
    f"QUALIFY row_number() OVER (PARTITION BY {_sql.FIELDS} ORDER BY load_id) = 1"
)

FIRST_ROW_PER_RAW_KEY_SQL = (
    f"SELECT load_id, {_sql.FIELDS} FROM ({_sql.MARKED_FEED}) "
    "QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY load_id) = 1"
)

DEPARTMENT_ALLOWLIST_FILTER_SQL = (
    f"SELECT load_id, {_sql.FIELDS} FROM hr_feed WHERE department IN ("
    + ", ".join(f"'{d}'" for d in S.allowed) + ")"
)

REQUIRED_FIELDS_FILTER_SQL = (
    f"SELECT load_id, {_sql.FIELDS} FROM ({_sql.MARKED_FEED}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in S.required)
)

NUMERIC_COERCION_SQL = (
    "SELECT load_id, " + ", ".join(f"{_sql.number(c)} AS {c}" for c in S.numeric if c != S.key)
    + f", {_sql.number(S.key)} AS {S.key} FROM hr_feed"
)

TRUNCATE_TO_INT_SQL = "SELECT load_id, " + ", ".join(
    f"TRY_CAST(trunc({_sql.number(c)}) AS INTEGER) AS {c}"
    for c in ("age", "years_of_experience", "performance_rating", "support_rating")
) + " FROM hr_feed"

MONEY_CAST_SQL = (
    f"SELECT load_id, {_sql.money(_sql.number('salary'))} AS salary, "
    f"{_sql.money(_sql.number('total_sales'))} AS total_sales FROM hr_feed"
)

RATING_RANGE_NULLIFY_SQL = (
    "SELECT load_id, CASE WHEN performance_rating BETWEEN 1 AND 5 THEN performance_rating END "
    "AS performance_rating, CASE WHEN support_rating BETWEEN 1 AND 5 THEN support_rating END "
    f"AS support_rating FROM (SELECT load_id, {_sql.number('performance_rating')} AS performance_rating, "
    f"{_sql.number('support_rating')} AS support_rating FROM hr_feed)"
)

LOWER_BOUND_NULLIFY_SQL = (
    "SELECT load_id, CASE WHEN age > 0 THEN age END AS age, CASE WHEN salary >= 0 THEN salary END "
    f"AS salary FROM (SELECT load_id, {_sql.number('age')} AS age, {_sql.number('salary')} AS salary "
    "FROM hr_feed)"
)

WHITESPACE_STRIP_SQL = f"SELECT load_id, {_sql.stripped('country')} AS country FROM ({_sql.MARKED_FEED})"

TYPED_KEY_COLLISIONS_SQL = (
    f"WITH t AS ({_sql.TYPED}), r AS (SELECT employee_id, raw_id, min(load_id) AS first FROM t "
    "WHERE employee_id IS NOT NULL GROUP BY employee_id, raw_id) "
    "SELECT employee_id, list(raw_id ORDER BY first) AS raw_ids, min(first) AS winner_load_id "
    "FROM r GROUP BY employee_id HAVING count(*) > 1"
)
