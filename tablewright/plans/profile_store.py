"""Stored profiles of export files, from which the whole feed is profiled.

A profile holds counts, extremes and two mergeable sketches per column: one for
distinct texts, one for quartiles. Profiles of many files add up to that of the
feed, so files that have one need not be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import to_number
from tablewright.plans.cleaning import mark_feed
from tablewright.plans.publish import complete_versions, publish_version
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec

#: Distinct counts are off by 1.6 % and ranks of quartiles by 0.4 % of the rows, typically.
DISTINCT_SKETCH_BITS, QUARTILE_SKETCH_SIZE = 12, 800


def _profiles(feed: DataFrame, file_col: str, spec: FeedSpec) -> DataFrame:
    """One row per file and column, with its sketches."""
    figures, cells = [], []
    for i, c in enumerate(spec.columns):
        number = to_number(c) if c in spec.numeric else F.lit(None).cast("double")
        parts = {"missing": F.count_if(F.col(c).isNull()), "texts": F.hll_sketch_agg(c, DISTINCT_SKETCH_BITS), "min": F.min(number), "max": F.max(number)}
        if c in spec.numeric:
            parts["numbers"] = F.when(F.count(number) > 0, F.kll_sketch_agg_double(number, QUARTILE_SKETCH_SIZE))
        figures += [part.alias(f"{name}{i}") for name, part in parts.items()]
        held = [F.col(f"{name}{i}").alias(name) for name in parts]
        if c not in spec.numeric:
            held.append(F.lit(None).cast("binary").alias("numbers"))
        cells.append(F.struct(F.lit(c).alias("column_name"), *held))
    arrival = [F.count(F.lit(1)).alias("rows"), F.min(spec.order).alias("first"), F.max(spec.order).alias("last")]
    return mark_feed(feed, spec).groupBy(file_col).agg(*arrival, *figures).select(file_col, "rows", "first", "last", F.inline(F.array(*cells)))


def store_profiles(spark: SparkSession, feed: DataFrame, root: str, file_col: str = "source_file", spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Profile the files of ``feed`` that have no profile under ``root``; return those of all its files.

    Files are told by name, row count and first and last arrival id, for which
    only these two columns are read; a file that was sent again with other rows
    is profiled again. The other columns are read from the first to the last
    arrival of new files only.
    """
    files = feed.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"), F.min(spec.order).alias("first"), F.max(spec.order).alias("last"))
    told = [file_col, "rows", "first", "last"]

    def stored() -> DataFrame | None:
        versions = complete_versions(spark, root)
        return spark.read.parquet(*[f"{v}/profiles" for v in versions]) if versions else None

    known = stored()
    new = files if known is None else files.join(known.select(*told).distinct(), told, "left_anti")
    span = new.agg(F.min("first"), F.max("last")).first()
    if span[0] is not None:
        rows = feed.where(F.col(spec.order).between(*span)).join(new.select(file_col), file_col, "left_semi")
        publish_version(spark, root, {"profiles": _profiles(rows, file_col, spec)})
        known = stored()
    if known is None:
        return _profiles(feed, file_col, spec)
    return known.join(files, told, "left_semi").dropDuplicates([file_col, "column_name"])


def profile_report(profiles: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Figures of every file and column, and of all files together where the file is NULL. Reads stored profiles only."""
    whole = profiles.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.hll_union_agg("texts").alias("texts"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("numbers", QUARTILE_SKETCH_SIZE).alias("numbers"),
    ).withColumn(file_col, F.lit(None).cast("string"))
    quartile = lambda q: F.when(F.col("min").isNotNull(), F.kll_sketch_get_quantile_double("numbers", F.lit(q)))
    return profiles.drop("first", "last").unionByName(whole).select(
        file_col, "column_name", "rows", "missing", F.hll_sketch_estimate("texts").alias("distinct"),
        "min", quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"), "max",
    )
