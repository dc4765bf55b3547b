"""Change histories: runs of neighbouring rows that agree, per key and in order.

A window over a key would put all rows of a hot key into one task. Here the
rows are dealt by key and order into slices that may cut a key anywhere. Runs
are found within each slice; what a cut parted is joined again from one row for
each slice of the keys that lie in several, of which there are at most as many
as slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.workspace import checkpoint_root


def state_periods(rows: DataFrame, key: str, order: Sequence[str], state: Sequence[str]) -> DataFrame:
    """(key, version, state, valid_from, valid_to, rows): a row for each run of equal neighbours.

    A key's rows are ordered by ``order``, which must be unique within the key.
    Neighbours whose ``state`` columns all agree (NULL with NULL) form a run;
    runs are numbered from 1. ``valid_from`` is the first column of ``order`` in
    the run's first row, ``valid_to`` that of the next run, NULL for the last.
    """
    checkpoint_root(rows.sparkSession)
    # Dealing rows into ranges reads them twice, once for a sample, so they are prepared and stored first.
    packed = rows.select(F.col(key).alias("key"), F.struct(*order).alias("at"), F.struct(*state).alias("state")).checkpoint()
    sliced = packed.repartitionByRange("key", "at").withColumn("slice", F.spark_partition_id())

    here = Window.partitionBy("slice", "key").orderBy("at")
    begins = (F.row_number().over(here) == 1) | ~F.lag("state").over(here).eqNullSafe(F.col("state"))
    numbered = sliced.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(here))
    parts = numbered.groupBy("slice", "key", "run").agg(
        F.min("at").alias("start"), F.min_by("state", "at").alias("state"), F.count(F.lit(1)).alias("rows")
    )
    by_run = Window.partitionBy("slice", "key").orderBy("run")
    parts = parts.withColumn("next", F.lead("start").over(by_run)).checkpoint()

    # Slices follow the order of keys, so a key that lies in several is the first or last one of each.
    edges = parts.groupBy("slice").agg(F.array_distinct(F.array(F.min("key"), F.max("key"))).alias("keys"))
    cut = edges.select(F.explode("keys").alias("cut_key")).groupBy("cut_key").count().where("count > 1")
    ends = parts.join(F.broadcast(cut), F.col("key") == F.col("cut_key"), "left_semi").groupBy("slice", "key").agg(
        F.min_by("state", "run").alias("first"), F.max_by("state", "run").alias("last"), F.max("run").alias("runs"),
        F.min(F.when(F.col("run") == 1, F.col("start"))).alias("start_1"), F.min(F.when(F.col("run") == 2, F.col("start"))).alias("start_2"),
    )
    across = Window.partitionBy("key").orderBy("slice")
    before, after = across.rowsBetween(Window.unboundedPreceding, -1), across.rowsBetween(1, Window.unboundedFollowing)
    goes_on = F.lag("slice").over(across).isNotNull() & F.lag("last").over(across).eqNullSafe(F.col("first"))
    ends = ends.withColumn("goes_on", goes_on)
    ends = ends.withColumns({"new_runs": F.expr("runs - int(goes_on)"), "start_new": F.expr("if(goes_on, start_2, start_1)")})
    shifts = ends.select(
        F.col("slice").alias("its_slice"), F.col("key").alias("its_key"),
        (F.coalesce(F.sum("new_runs").over(before), F.lit(0)) - F.col("goes_on").cast("int")).alias("shift"),
        F.min("start_new").over(after).alias("later"),
    ).checkpoint()
    # At most two rows for each slice. Only runs of these keys can go on in another slice; all others stay where they are.
    shifts = F.broadcast(shifts)
    inside = parts.join(shifts, F.col("key") == F.col("its_key"), "left_anti").select("key", F.col("run").alias("version"), "state", "start", "next", "rows")
    placed = parts.join(shifts, (F.col("slice") == F.col("its_slice")) & (F.col("key") == F.col("its_key")))
    placed = placed.select("key", (F.col("run") + F.col("shift")).alias("version"), "state", "start", F.coalesce("next", "later").alias("next"), "rows")
    joined = placed.groupBy("key", "version").agg(
        F.min_by("state", "start").alias("state"), F.min("start").alias("start"), F.max("next").alias("next"), F.sum("rows").alias("rows")
    )
    whole = inside.unionByName(joined)
    return whole.select(
        F.col("key").alias(key), F.col("version").cast("bigint").alias("version"), "state.*",
        F.col("start").getField(order[0]).alias("valid_from"), F.col("next").getField(order[0]).alias("valid_to"), "rows",
    )
