"""Keep-first deduplication and first-writer-wins inserts.

All of these use aggregation rather than a window: ``min(struct(order, ...))``
is combined map-side, so a key or a group of copies holding a large share of
all rows is reduced inside each map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_by(df: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """The row with the lowest ``order`` per ``group`` (NULLs form one group)."""
    rest = [c for c in df.columns if c not in group and c != order]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("__first")
    agg = df.groupBy(*group).agg(packed)
    return agg.select(
        F.col(f"__first.{order}").alias(order),
        *[F.col(g) for g in group],
        *[F.col(f"__first.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def drop_exact_duplicates(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Remove rows whose ``columns`` all equal (NULL equal to NULL) those of a
    row with a lower ``order``; the earliest row of each group stays."""
    return _first_by(df, list(columns), order)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key; NULL keys form one group."""
    return _first_by(df, list(keys), order)


def insert_new_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``; within the batch
    the first writer (lowest ``order``) wins. Insert-or-ignore semantics."""
    if order is not None:
        batch = keep_first_per_key(batch, keys, order)
    # Target keys are made distinct first (combined map-side), so a key that
    # repeats across much of the target reaches the join as one row.
    existing = target.select(*keys).where(F.col(keys[0]).isNotNull()).distinct()
    return batch.join(existing, list(keys), "left_anti")
