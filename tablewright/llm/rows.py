"""Short keys that stand for whole rows, so that texts need not be compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of a row's key.
ROW_KEY = "struct<a:bigint,b:bigint>"


def row_key(*columns: str) -> Column:
    """128 bits that tell rows apart by the values of ``columns``, nulls included.

    With 64 bits, a few pairs among some ten billion documents would share a key,
    and one of each pair could get lost.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    key = F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    # Keys that come back from Arrow have this very type; joined with another, all rows would be shuffled again.
    return key.cast(ROW_KEY)
