"""The data-quality report of a raw table, as one (section, item, value) table.

Sections that need one number each share a global aggregate, and all lists of
values share a grouped one; the union is what a person reads before cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import to_number
from tablewright.operators import profile
from tablewright.operators.audit import union_all
from tablewright.operators.numbering import number_rows
from tablewright.operators.quantiles import exact_quantiles
from tablewright.plans.cleaning import mark_feed
from tablewright.sources.workspace import checkpoint_root
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec

RATINGS = ("performance_rating", "support_rating")


def _section(df: DataFrame, name: str, item, value) -> DataFrame:
    text = lambda x: (F.col(x) if isinstance(x, str) else x).cast("string")
    return df.select(F.lit(name).alias("section"), text(item).alias("item"), text(value).alias("value"))


def _value_counts(marked: DataFrame, spec: FeedSpec) -> DataFrame:
    """(name, value, first, count) of every value that the report lists, from one scan.

    A measure on rows of another category is listed under ``misplaced:`` and its name.
    """
    always = [(c, F.col(c), F.lit(True)) for c in (spec.category, "country", spec.date_column, *RATINGS)]
    misplaced = [
        (f"misplaced:{measure}", F.col(measure), ~F.col(spec.category).eqNullSafe(F.lit(owner)) & F.col(measure).isNotNull())
        for owner, _, measure in spec.routes
    ]
    stacked = F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value"), k.alias("listed")) for n, v, k in always + misplaced])
    return marked.select(spec.order, F.inline(stacked)).where("listed").groupBy("name", "value").agg(
        F.min(spec.order).alias("first"), F.count(F.lit(1)).alias("count")
    )


def quality_report(raw: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Shape, missing values, duplicates, types, first rows, first-seen
    categories and countries, first date texts, rating frequencies, salary
    summary, non-numeric salaries and misplaced measures."""
    m = mark_feed(raw, spec)
    cols = [spec.order, *spec.columns]
    salary = to_number("salary")
    once = m.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in spec.columns],
        F.count_if(salary.isNull()).alias("non_numeric"),
        F.count(salary).alias("count"),
        F.avg(salary).alias("mean"),
        F.stddev_samp(salary).alias("std"),
        F.min(salary).alias("min"),
        F.max(salary).alias("max"),
    )
    single = [
        ("shape", "rows", F.col("rows")), ("shape", "columns", F.lit(len(cols))),
        *[("missing", c, F.col(f"missing_{c}")) for c in spec.columns],
        *[("salary_summary", c, F.col(c)) for c in ("count", "mean", "std", "min", "max")],
        ("non_numeric_salary", "salary", F.col("non_numeric")),
    ]
    parts = [once.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(i).alias("item"), v.cast("string").alias("value")) for s, i, v in single
    ])))]
    repeats = [("duplicate_rows", "rows", "duplicates"), ("duplicate_keys", spec.key, "key_duplicates")]
    parts.append(profile.duplicate_count(m, spec.columns, key=spec.key).select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(i).alias("item"), F.col(c).cast("string").alias("value")) for s, i, c in repeats
    ]))))
    types = profile.column_types(raw.select(*cols))
    parts.append(_section(types, "types", "column_name", "data_type"))
    head = mark_feed(profile.head_rows(raw.select(*cols), spec.order, 5), spec)  # only these few rows need marking
    parts.append(_section(head, "first_rows", "position", F.to_json(F.struct(*cols))))
    checkpoint_root(raw.sparkSession)
    values = _value_counts(m, spec).checkpoint()
    shown = F.coalesce(F.col("value"), F.lit("<NULL>"))
    seen = number_rows(values.where(F.col("name").isin(spec.category, "country")), ["first"], partition_by=["name"])
    parts.append(seen.select(F.concat(F.lit("distinct_"), "name").alias("section"), F.col("position").cast("string").alias("item"), shown.alias("value")))
    dates = profile.head_rows(values.where(F.col("name") == spec.date_column).select("first", "value"), "first", 20)
    parts.append(_section(dates, "first_dates", "position", shown))
    rated = values.where(F.col("name").isin(*RATINGS) & F.col("value").isNotNull())
    parts.append(_section(rated, "rating_counts", F.concat_ws(":", "name", "value"), "count"))
    misplaced = values.where(F.col("name").startswith("misplaced:"))
    parts.append(_section(misplaced, "misplaced_measures", F.concat_ws(":", F.substring_index("name", ":", -1), "value"), "count"))
    quart = exact_quantiles(m.select(spec.order, salary.alias("salary")), "salary",
                            {"p25": 0.25, "p50": 0.5, "p75": 0.75}, tiebreak=spec.order)
    parts.append(quart.select(F.inline(F.array(*[
        F.struct(F.lit("salary_summary").alias("section"), F.lit(c).alias("item"), F.col(c).cast("string").alias("value")) for c in ("p25", "p50", "p75")
    ]))))
    return union_all(parts)
