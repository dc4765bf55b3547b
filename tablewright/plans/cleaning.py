"""The cleaning chain: from raw text rows to clean, repaired employee rows.

Order matters and is fixed: markers become NULL, exact copies go, the first
row per raw key is kept (before any validation, on raw text), the category is
checked against its allow-list, required fields are checked, and only then are
dates, numbers and text repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import to_number
from tablewright.functions.text import mark_missing, strip_space, title_case
from tablewright.operators.dedup import keep_first_per_key
from tablewright.operators.filters import (
    allowlist_filter,
    nullify_below_bound,
    nullify_outside_range,
    required_filter,
)
from tablewright.spec import COMPAT_MISSING_TEXT, EMPLOYEE_SPEC, FeedSpec


def mark_feed(feed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """The feed with missing markers in its data fields turned into NULL."""
    return feed.withColumns({c: mark_missing(c, spec.markers) for c in spec.columns})


def fill_missing_text(feed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """As-coded behaviour: a missing field holds the text ``NaN``."""
    return feed.withColumns({c: F.coalesce(F.col(c), F.lit(COMPAT_MISSING_TEXT)) for c in spec.columns})


def feed_fields(feed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """The arrival order and the data fields, with the columns ``keep`` besides."""
    return feed.select(*keep, spec.order, *spec.columns)


def exact_duplicate_removal(marked: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """The earliest row of each group of rows equal in all data fields."""
    from tablewright.operators.dedup import drop_exact_duplicates

    return drop_exact_duplicates(feed_fields(marked, spec), spec.columns, spec.order)


def first_row_per_raw_key(marked: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, within: tuple[str, ...] = ()) -> DataFrame:
    """The earliest row per raw key text, after exact-copy removal; for each value of the columns ``within``.

    A row removed as an exact copy always shares its key with an earlier row,
    so keeping the earliest row per key of the whole table keeps exactly the
    rows that exact-copy removal followed by key dedup would keep. One
    aggregation therefore does both steps.
    """
    return keep_first_per_key(feed_fields(marked, spec, within), [*within, spec.key], spec.order)


def validated(first_rows: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Rows with an allowed category and all required fields present."""
    return required_filter(allowlist_filter(first_rows, spec.category, spec.allowed), spec.required)


def repair(df: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Dates to dates, numbers to doubles with range repair, text stripped and
    title-cased. The key stays raw text; typing comes later."""
    numbers = {c: to_number(c) for c in spec.numeric if c != spec.key}
    out = df.withColumns({spec.date_column: parse_date(spec.date_column, spec.date_formats), **numbers})
    out = nullify_outside_range(out, spec.ranges)
    out = nullify_below_bound(out, spec.lower_bounds)
    return out.withColumns({c: title_case(strip_space(c)) for c in spec.text_columns})


def clean_records(
    feed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, compat: bool = False, within: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicated, validated and repaired rows, one per surviving raw key.

    ``received`` holds each row's fields as they came. With columns ``within``,
    such as the source file, the rows of each of their values are cleaned as if
    they were a feed of their own.
    """
    # The first row per key is chosen by the marked key but among unmarked rows, so
    # the fields as they came cost nothing in the shuffle and need no join later.
    keyed = feed_fields(feed, spec, within).withColumn("__key", mark_missing(spec.key, spec.markers))
    first = keep_first_per_key(keyed, [*within, "__key"], spec.order).drop("__key")
    marked = mark_feed(first.withColumn("received", F.array(*spec.columns)), spec)
    if compat:
        marked = fill_missing_text(marked, spec)
    return repair(validated(marked, spec), spec)
