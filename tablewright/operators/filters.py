"""Row filters and in-place value repairs, with two-valued logic for NULLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def allowlist_filter(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is exactly one of ``allowed``; NULL is dropped.

    A plain IN predicate (NULL counts as false in a filter), so Spark can push
    it into the Parquet scan."""
    return df.where(F.col(column).isin(list(allowed)))


def required_filter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no NULL among ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value is not ``value``; rows with a NULL value are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def within(c: Column, lo, hi) -> Column:
    """The value when lo <= value <= hi, else NULL."""
    return F.when(c.between(lo, hi), c)


def above(c: Column, bound, strict: bool) -> Column:
    """Null out values at or below ``bound`` (strict) or below it (not strict)."""
    return F.when(c > bound, c) if strict else F.when(c >= bound, c)


def nullify_outside_range(df: DataFrame, ranges: dict) -> DataFrame:
    """Keep every row; values outside their inclusive range become NULL."""
    return df.withColumns({c: within(F.col(c), lo, hi) for c, (lo, hi) in ranges.items()})


def nullify_below_bound(df: DataFrame, bounds: Sequence[tuple]) -> DataFrame:
    """Keep every row; values at/below (strict) or below a bound become NULL."""
    return df.withColumns({c: above(F.col(c), b, strict) for c, b, strict in bounds})
