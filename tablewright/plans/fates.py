"""Where every raw row left the load, and the funnel of row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.dedup import drop_exact_duplicates
from tablewright.plans.cleaning import feed_fields, first_row_per_raw_key, mark_feed, repair, validated
from tablewright.plans.staging import typed_rows, winners
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec

FUNNEL_STAGES = ("loaded", "exact_dedup", "key_dedup", "department_valid", "required_present", "published")


def row_fate(feed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """(order, fate) for every raw row: the first stage that removed it, or
    ``published``.

    All joins are on the unique arrival id, so a hot key or a large group of
    copies never meets a skewed join; the grouping steps are map-side combined.
    """
    marked = mark_feed(feed, spec)
    o = spec.order
    content_first = drop_exact_duplicates(feed_fields(marked, spec), spec.columns, o).select(
        o, F.lit(True).alias("__content_first")
    )
    key_first = first_row_per_raw_key(marked, spec)
    cat_ok = F.coalesce(F.col(spec.category).isin(list(spec.allowed)), F.lit(False))
    req_ok = F.lit(True)
    for c in spec.required:
        req_ok = req_ok & F.col(c).isNotNull()
    staged = key_first.withColumn(
        "__stage", F.when(~cat_ok, "invalid_department").when(~req_ok, "missing_required")
    )
    survivors = staged.where(F.col("__stage").isNull()).drop("__stage")
    typed = typed_rows(repair(survivors, spec), spec)
    win = winners(typed, spec).select(o, F.lit("published").alias("__win"))
    typed_fate = typed.select(
        o, F.when(F.size("violations") > 0, "violation").alias("__typed")
    ).join(win, o, "left").select(o, F.coalesce("__typed", "__win", F.lit("typed_key_conflict")).alias("__late"))
    first_fate = staged.select(o, "__stage").join(typed_fate, o, "left").select(
        o, F.coalesce("__stage", "__late").alias("__kf")
    )
    out = marked.select(o).join(content_first, o, "left").join(first_fate, o, "left")
    fate = F.coalesce(
        F.col("__kf"),
        F.when(F.col("__content_first"), F.lit("duplicate_key")).otherwise(F.lit("exact_duplicate")),
    )
    return out.select(o, fate.alias("fate"))


def cleaning_funnel(
    feed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, counted: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Rows left after each stage, from loading to publishing.

    Each count is an aggregate, with no per-row join: exact copies leave as
    many rows as there are distinct field combinations, key dedup leaves one
    row per raw key (an exact copy always shares its key with an earlier row),
    the two filters count the surviving first rows, and publishing counts the
    typed-key winners. The three aggregates share the key grouping's shuffle.

    A feed already reduced to rows that may be the first of their key cannot
    give the counts ``loaded`` and ``exact_dedup``; ``counted`` then holds them,
    in tables of one row with a column per stage.
    """
    marked = mark_feed(feed, spec)
    if counted is None:
        counted = [feed_fields(marked, spec).agg(
            F.count(F.lit(1)).alias("loaded"),
            F.count_distinct(F.struct(*[F.col(c) for c in spec.columns])).alias("exact_dedup"),
        )]
    key_first = first_row_per_raw_key(marked, spec)
    cat_ok = F.coalesce(F.col(spec.category).isin(list(spec.allowed)), F.lit(False))
    req_ok = F.lit(True)
    for c in spec.required:
        req_ok = req_ok & F.col(c).isNotNull()
    mid = key_first.agg(
        F.count(F.lit(1)).alias("key_dedup"),
        F.count_if(cat_ok).alias("department_valid"),
        F.count_if(cat_ok & req_ok).alias("required_present"),
    )
    published = winners(typed_rows(repair(validated(key_first, spec), spec), spec), spec)
    tail = published.agg(F.count(F.lit(1)).alias("published"))
    parts = [
        part.select(F.inline(F.array(*[
            F.struct(F.lit(stage).alias("stage"), F.col(stage).cast("bigint").alias("rows")) for stage in part.columns
        ])))
        for part in (*counted, mid, tail)
    ]
    stages = F.array(*[F.lit(s) for s in FUNNEL_STAGES])
    out = reduce(DataFrame.unionByName, parts)
    return out.select("stage", F.array_position(stages, F.col("stage")).cast("int").alias("position"), "rows")
