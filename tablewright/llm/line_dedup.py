"""Removing lines that a site repeats on many of its pages.

Menus, notices and license lines recur on a fixed share of a site's pages,
whatever the site's size. For each site the pages that hold a line are counted
and divided by all its pages; lines above the ratio are dropped everywhere on
the site. Copies of a page count as one page, so a page that is there many
times keeps its text, for document deduplication to deal with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources.workspace import new_run_dir

RATIO = 0.02
LEAST_PAGES = 3


def _mark(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES, site_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """(site, lines): hashes of the lines that more than ``ratio`` of the site's pages hold.

    Pages of a site with the same lines in the same order count as one.
    At most 1/ratio times the lines of an average page can pass, so a site's
    list stays short.
    """
    lines = F.transform(F.filter(F.split(F.coalesce(text_col, F.lit("")), "\n"), lambda x: F.trim(x) != ""), _mark)
    pages = docs.select(F.col(site_col).alias("site"), lines.alias("lines")).withColumn("page", F.xxhash64("lines"))
    pages = pages.withColumn("lines", F.array_distinct("lines")).dropDuplicates(["site", "page"])
    # The null line counts the pages themselves.
    marks = pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "lines")).alias("line"))
    counted = marks.groupBy("site", "line").agg(F.count("*").alias("pages"))
    listed = counted.where((F.col("line").isNull()) | (F.col("pages") >= least_pages))
    totals = listed.where("line is null").select(F.col("site").alias("__site"), F.col("pages").alias("all_pages"))
    frequent = listed.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("__site")))
    return frequent.where(F.col("pages") > ratio * F.col("all_pages")).groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES, site_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``docs`` with the site's boilerplate lines taken out of the text, and new columns n_lines and n_dropped.

    Lines are compared without the spaces around them; blank lines stay. Null
    texts stay null, with no lines. Pages without site are one site. Rows are
    never dropped, and an empty table gives no rows.
    """
    # Written first, so that Spark knows the size of the lists and broadcasts them only if they are small.
    path = new_run_dir(docs.sparkSession, "boilerplate")
    boilerplate_lines(docs, ratio, least_pages, site_col, text_col).write.parquet(path)
    lists = docs.sparkSession.read.parquet(path).toDF("listed", "boilerplate")
    rows = docs.select(F.struct("*").alias("doc"), F.col(site_col).alias("site"), F.col(text_col).alias("whole"), F.split(text_col, "\n").alias("lines"))
    joined = rows.join(lists, F.col("site").eqNullSafe(F.col("listed")), "left")
    left = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("boilerplate", _mark(x)), F.lit(False)))
    cut = joined.select("doc", "whole", "lines", left.alias("left"))
    text = F.array_join("left", "\n")
    found = {"n_lines": F.greatest(F.size("lines"), F.lit(0)), "n_dropped": F.when(F.col("whole").isNull(), 0).otherwise(F.size("lines") - F.size("left"))}
    kept = [text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c not in found]
    return cut.select(*kept, *[value.alias(name) for name, value in found.items()])
