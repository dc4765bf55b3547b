"""Rows that arrive after rows with a later time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Arrival ids per slice; ids are unique, so a slice never holds more rows.
SLICE_IDS = 100_000


def _seconds(time: Column) -> Column:
    """Seconds since 1970 with microseconds, whatever the session's time zone."""
    whole = F.unix_date(F.to_date(time)) * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return whole.cast("decimal(20,6)") + F.date_part(F.lit("SECOND"), time)


def late_rows(df: DataFrame, order: str, time: str, group: str) -> DataFrame:
    """(order, group, time, delay_seconds, late_in_group) of each row that follows, by ``order``, one with a later ``time``.

    The latest time so far is kept per slice of arrival ids and then within
    the slice, so no task sorts the whole table.
    """
    rows = df.select(order, group, time, F.floor(F.col(order) / SLICE_IDS).alias("__slice"))
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice.
    before = rows.groupBy("__slice").agg(F.max(time).alias("__top")).select("__slice", F.max("__top").over(earlier).alias("__before"))
    here = Window.partitionBy("__slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("__before", "__here")
    late = rows.withColumn("__here", F.max(time).over(here)).join(before, "__slice").where(latest > F.col(time)).select(
        order, group, time, (_seconds(latest) - _seconds(F.col(time))).cast("double").alias("delay_seconds")
    )
    counts = late.groupBy(F.col(group).alias("__group")).agg(F.count("*").alias("late_in_group"))
    return late.join(counts, F.col(group).eqNullSafe(F.col("__group"))).drop("__group")
