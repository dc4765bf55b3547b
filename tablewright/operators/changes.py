"""What would change if one table took the place of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, change, changed_columns) of rows that are removed, added or changed; equal rows are left out.

    Rows meet by ``key``, which ``new`` holds once; every old row is compared,
    also those that share a key. NULL equals NULL only. ``changed_columns``
    lists names in alphabetical order and is empty for added and removed rows.
    """
    pack = lambda side, df: df.select(F.col(key).alias(f"{side}_key"), F.struct(*columns).alias(side))
    both = pack("old", old).join(pack("new", new), F.col("old_key") == F.col("new_key"), "full_outer")
    change = F.when(F.col("new_key").isNull(), "removed").when(F.col("old_key").isNull(), "added").otherwise("changed")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]
    named = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = both.select(F.coalesce("old_key", "new_key").alias(key), change.alias("change"), named.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
