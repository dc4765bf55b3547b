"""Dense row numbering over a sort order, without a single-partition window.

``row_number()`` over a window with no ``partitionBy`` pulls the whole table
into one task. Here the table is range-partitioned on the order (Spark splits
it into balanced slices), each slice is sorted and numbered locally with
``monotonically_increasing_id`` (which encodes the slice index in its high
bits), and the slices are shifted by the row counts of earlier slices. The
count table has one row per slice (per group, when numbering within groups),
so it is small and bounded by the partition count.

The tagged slices are checkpointed to the session's reliable checkpoint
folder, so the counts and the numbers are read from the same frozen slices
even if executors are lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import as_column
from tablewright.sources.workspace import checkpoint_root

_SLICE_BITS = 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in ``order`` within each ``partition_by`` group.

    Ties in ``order`` are numbered in an arbitrary order; give a unique order
    (add a key column) when the numbers must be reproducible.
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, num_partitions)
    keys = [F.col(c) for c in partition_by] + [as_column(o) for o in order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__seq", F.monotonically_increasing_id())
        .withColumn("__slice", F.shiftright("__seq", _SLICE_BITS))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(*partition_by, "__slice").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__seq").alias("__first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shifts = counts.select(
        *[F.col(c).alias(f"__g_{c}") for c in partition_by],
        F.col("__slice").alias("__g_slice"),
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
    )
    if not partition_by:
        # One row per slice: bounded by the partition count.
        shifts = F.broadcast(shifts)
    cond = [tagged["__slice"] == shifts["__g_slice"]] + [
        tagged[c].eqNullSafe(shifts[f"__g_{c}"]) for c in partition_by
    ]
    joined = tagged.join(shifts, cond, "inner")
    pos = (F.col("__seq") + F.col("__shift") + 1).alias(name)
    return joined.select(*[F.col(c) for c in df.columns], pos)
