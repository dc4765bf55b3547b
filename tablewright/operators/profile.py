"""Data-quality profiling of a raw table: every section is a small DataFrame
computed by executors; only report rows ever reach the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import to_number
from tablewright.functions.text import is_blank, text_format
from tablewright.operators.numbering import number_rows
from tablewright.sources.workspace import checkpoint_root

# So many row numbers at most are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def _rows(*structs: Column) -> Column:
    """Explode a fixed list of structs into rows (unpivot of a one-row result)."""
    return F.inline(F.array(*structs))


def profile_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count (repeats included) and the number of profiled columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(columns)).cast("int").alias("columns")
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, position, missing): NULLs per column, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                         F.col(c).cast("bigint").alias("missing")) for i, c in enumerate(columns)])
    )


def missing_counts_by(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """(by, column_name, rows, missing): NULLs per column within each group."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return agg.select(
        by,
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
                         F.col(c).cast("bigint").alias("missing")) for c in columns]),
    )


def duplicate_count(df: DataFrame, columns: Sequence[str], key: str | None = None) -> DataFrame:
    """Rows minus distinct combinations of ``columns`` (NULL equal to NULL).

    With ``key``, one of the columns, ``key_duplicates`` holds rows minus
    distinct keys besides. The keys are counted from the distinct combinations,
    so that the rows are read once for both.
    """
    if key is not None:
        combinations = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
        keys = combinations.groupBy(key).agg(F.sum("__rows").alias("__rows"), F.count(F.lit(1)).alias("__combinations"))
        rows = F.coalesce(F.sum("__rows"), F.lit(0))
        return keys.agg(
            (rows - F.coalesce(F.sum("__combinations"), F.lit(0))).alias("duplicates"),
            (rows - F.count(F.lit(1))).alias("key_duplicates"),
        )
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in columns]))).alias("duplicates")
    )


def _type_name(dtype) -> str:
    """SQL type name; a timestamp is ``timestamp`` with or without a time zone."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def column_types(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type) from the declared schema only."""
    rows = [(f.name, i + 1, _type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string")


def _stacked(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: (keep..., column_name, value)."""
    return df.select(
        *keep,
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]),
    )


def first_seen_distinct(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Distinct values per column, NULL included, ranked by first appearance."""
    firsts = _stacked(df, columns, [order]).groupBy("column_name", "value").agg(
        F.min(order).alias("first_load_id")
    )
    ranked = number_rows(firsts, ["first_load_id"], partition_by=["column_name"], name="position")
    return ranked.select("column_name", "value", "first_load_id", F.col("position").cast("int"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-NULL text per column, most frequent first; ties by
    value in byte order."""
    counts = (
        _stacked(df, columns).where(F.col("value").isNotNull()).groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = number_rows(counts, [F.col("count").desc(), F.col("value").asc()], partition_by=["column_name"])
    return ranked.select("column_name", "value", "count", F.col("position").cast("int"))


def head_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` with position 1..n (a top-k, not a sort)."""
    top = df.orderBy(order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order)).cast("int").alias("position"), *df.columns)


def first_distinct(df: DataFrame, column: str, order: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct values (NULL included) by first appearance."""
    firsts = df.groupBy(column).agg(F.min(order).alias("first_load_id"))
    top = firsts.orderBy("first_load_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("first_load_id")).cast("int").alias("position"),
        F.col(column).alias("value"),
        "first_load_id",
    )


def non_numeric_count(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is not a plain number, missing values included."""
    return df.agg(F.count_if(to_number(column).isNull()).alias("non_numeric"))


def misplaced_measures(df: DataFrame, category: str, routes: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (owner, measure): frequencies of non-NULL measure texts on rows
    whose category is not exactly ``owner`` (NULL category included)."""
    parts = []
    for owner, measure in routes:
        parts.append(
            df.where(~F.col(category).eqNullSafe(F.lit(owner)) & F.col(measure).isNotNull())
            .groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(measure).alias("measure"), "value", "count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_losses(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """(column_name, present, lost): non-blank values, and those parsed to NULL."""
    aggs = []
    for c, parsed in parsers.items():
        present = F.col(c).isNotNull() & ~is_blank(c)
        aggs += [F.count_if(present).alias(f"{c}__p"), F.count_if(present & parsed.isNull()).alias(f"{c}__l")]
    agg = df.agg(*aggs)
    return agg.select(
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__p").alias("present"),
                         F.col(f"{c}__l").alias("lost")) for c in parsers])
    )


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, distinct): HyperLogLog++ estimates, one pass, mergeable."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    return agg.select(
        _rows(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct")) for c in columns])
    )


def frequent_values(df: DataFrame, column: str, min_share: float = 0.001) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with their exact counts.

    A mergeable sketch finds the candidates, and only these are counted; other
    values are never shuffled. The sketch misses the count of a value by less
    than a quarter of ``min_share`` of the rows, so every value with that share
    is among the first 2 / min_share candidates.
    """
    present = df.where(F.col(column).isNotNull()).select(column)
    most, tracked = math.ceil(2 / min_share), math.ceil(10.5 / min_share)
    sketch = present.agg(F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("__n"))
    candidates = sketch.select(F.explode("top.item").alias(column), "__n")
    counts = present.join(F.broadcast(candidates), column).groupBy(column, "__n").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(min_share) * F.col("__n")).select(column, "rows")


def approx_quartiles(df: DataFrame, value: Column, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max; approximate p25/p50/p75 that are input values
    with rank error at most 1/accuracy of the count."""
    v = value.alias("__v")
    base = df.select(v).where(F.col("__v").isNotNull())
    q = F.percentile_approx("__v", [0.25, 0.5, 0.75], accuracy)
    agg = base.agg(F.count(F.lit(1)).alias("count"), F.min("__v").alias("min"), q.alias("__q"), F.max("__v").alias("max"))
    return agg.select(
        "count", "min", F.get("__q", 0).alias("p25"), F.get("__q", 1).alias("p50"), F.get("__q", 2).alias("p75"), "max"
    )


def conflicting_keys(df: DataFrame, key: str, columns: Sequence[str], order: str) -> DataFrame:
    """Keys held by rows that are not all equal in ``columns``: rows, distinct
    variants and the lowest ``order``.

    Two map-side-combined aggregations: first per (key, variant), then per
    key, so a hot key arrives at its reducer as one row per variant.
    """
    variant = F.struct(*[F.col(c) for c in columns]).alias("__variant")
    per_variant = df.groupBy(F.col(key), variant).agg(
        F.count(F.lit(1)).alias("__rows"), F.min(order).alias("__first")
    )
    per_key = per_variant.groupBy(key).agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.min("__first").alias("winner_load_id"),
    )
    return per_key.where(F.col("variants") > 1).select(
        key, F.col("rows").cast("bigint"), F.col("variants").cast("bigint"), "winner_load_id"
    )


def value_bands(df: DataFrame, value: str, width: float, group_by: Sequence[str] = (), name: str = "rows") -> DataFrame:
    """Rows per fixed-width band [band_start, band_end) of ``value``, per group.

    Bands start at multiples of ``width``; a NULL value gets a NULL band, so
    the counts of a group add up to its rows. Only bands holding rows appear.
    The count is one grouped aggregate, combined map-side, so a band or a
    group holding most rows reaches its reducer as one partial row per task.
    """
    v = F.col(value).cast("double")
    start = (F.floor(v / F.lit(float(width))) * F.lit(float(width))).cast("double")
    counted = df.groupBy(*group_by, start.alias("band_start")).agg(F.count(F.lit(1)).alias(name))
    return counted.select(*group_by, "band_start", (F.col("band_start") + F.lit(float(width))).alias("band_end"), name)


def _cells(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """(__order, column_name, text, format, lost): one row per non-NULL text of the parsed columns."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), parsed.isNull().alias("lost")) for c, parsed in parsers.items()]
    return df.select("__order", F.inline(F.array(*cells))).where("text is not null").withColumn("format", text_format("text"))


def format_counts(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """(column_name, format, rows, lost, first): texts of each format, those lost, and the lowest ``__order`` of these.

    Only numbers are aggregated, so that a task keeps one entry per format and never sorts its texts.
    """
    return _cells(df, parsers).groupBy("column_name", "format").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("lost").alias("lost"), F.min(F.when(F.col("lost"), F.col("__order"))).alias("first")
    )


def format_inventory(df: DataFrame, parsers: dict[str, Column], order: str) -> DataFrame:
    """(column_name, format, rows, lost, lost_example) for every way in which the columns' texts are written.

    ``parsers`` holds what each column is parsed into; a text is lost if that is
    NULL. The example is the lost text that comes first in ``order``, a bigint;
    it is read from its row once the formats are counted.
    """
    checkpoint_root(df.sparkSession)
    placed = df.withColumn("__order", F.coalesce(order, F.lit(-(2**63))))  # rows without order come first
    counts = format_counts(placed, parsers).checkpoint()
    firsts = counts.where("lost > 0").select(F.col("first").alias("__order")).distinct()
    if firsts.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        firsts = F.broadcast(firsts)
    examples = _cells(placed.join(firsts, "__order", "left_semi"), parsers).where("lost").groupBy("column_name", "format").agg(
        F.min(F.struct("__order", "text")).alias("example")
    )
    return counts.join(examples, ["column_name", "format"], "left").select("column_name", "format", "rows", "lost", F.col("example.text").alias("lost_example"))
