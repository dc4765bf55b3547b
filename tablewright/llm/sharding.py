"""Shards of nearly equal size, by histogram sort.

Documents are ordered by a hash of their text and then of their identity, so
equal texts lie side by side. The bytes below evenly spaced keys are counted
over all documents at once; around every boundary between shards the count is
repeated with finer keys, until the boundary lies where the shards balance.
Only then do the documents move, once, to the shard that their key names.

The counts read a narrow checkpointed table of keys and sizes. A count sends
the driver at most ``MOST_COUNTS`` rows, whatever the table holds. Everything
is made of built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.workspace import checkpoint_root

SHARDS = 8
#: How far a boundary may miss its place, as a share of a shard's size: among single texts, and to keep equal texts together.
TOLERANCE, GROUP_TOLERANCE = 0.002, 0.05
MOST_COUNTS = 1 << 14
#: What one task sorts.
SLICE_BYTES = 64 << 20
KEY_BITS = 62


@dataclass
class Boundary:
    """A boundary that should have ``target`` bytes below it, and the keys between which it must lie.

    ``group`` is None while text keys are searched; then it is the text key within which identity keys are.
    """

    target: float
    low: int
    high: int
    below: int = 0
    group: int | None = None
    found: tuple[int, int] | None = None

    @property
    def bracket(self) -> tuple[int, int, int]:
        return (-1 if self.group is None else self.group, self.low, self.high)

    def _settle(self, key: int) -> None:
        self.found = (key, 0) if self.group is None else (self.group, key)

    def refine(self, counts: list[tuple[int, int, int]], share: float) -> None:
        """Settle the boundary, or narrow its keys. ``counts``: (lowest key, highest key, bytes) of each filled cell, in key order."""
        start = self.below
        for low, high, size in counts:
            if start + size >= self.target:
                break
            start += size
        before, after = self.target - start, start + size - self.target
        near = min(before, after)
        if near <= TOLERANCE * share or low == high and (self.group is not None or near <= GROUP_TOLERANCE * share):
            self._settle(low if before <= after else high + 1)
        elif low == high:
            self.below, self.group, self.low, self.high = start, low, 0, (1 << KEY_BITS) - 1
        else:
            self.below, self.low, self.high = start, low, high


def _counts(keys: DataFrame, brackets: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], list[tuple[int, int, int]]]:
    """For each bracket of keys, the bytes in evenly spaced cells of it."""
    cells = max(2, MOST_COUNTS // len(brackets))
    which, cell, key = F.lit(None), F.lit(None), F.lit(None)
    for i, (group, low, high) in enumerate(brackets):
        value = F.col("text_key") if group < 0 else F.col("row_key")
        inside = value.between(low, high) & (F.lit(True) if group < 0 else F.col("text_key") == group)
        which = F.when(inside, i).otherwise(which)
        key = F.when(inside, value).otherwise(key)
        cell = F.when(inside, F.floor((value - low) / F.lit((high - low) // cells + 1))).otherwise(cell)
    counted = keys.select(which.alias("i"), cell.alias("cell"), key.alias("key"), "size").where("i is not null")
    found = counted.groupBy("i", "cell").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
    out: dict[tuple[int, int, int], list[tuple[int, int, int]]] = {b: [] for b in brackets}
    for row in found.collect():
        out[brackets[row["i"]]].append((row["low"], row["high"], row["size"]))
    return {b: sorted(rows) for b, rows in out.items()}


def find_boundaries(keys: DataFrame, shards: int) -> tuple[list[tuple[int, int]], int]:
    """The (text key, row key) at which each shard but the first begins, and the size of all rows of ``keys``."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    boundaries = [Boundary(share * i, 0, (1 << KEY_BITS) - 1) for i in range(1, shards)] if total else []
    while searched := [b for b in boundaries if b.found is None]:
        counts = _counts(keys, sorted({b.bracket for b in searched}))
        for b in searched:
            b.refine(counts[b.bracket], share)
    return [b.found for b in boundaries], total


def _keys(id_col: str, text_col: str) -> tuple[Column, Column, Column]:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    short = lambda *x: F.shiftrightunsigned(F.xxhash64(*x), 64 - KEY_BITS)
    size = (F.octet_length(text) + 1).cast("bigint")
    return short(text).alias("text_key"), short(F.lit(1), F.col(id_col), text).alias("row_key"), size.alias("size")


def _shard(boundaries: list[tuple[int, int]]) -> Column:
    at = F.struct("text_key", "row_key")
    starts = [F.struct(F.lit(a).cast("bigint").alias("text_key"), F.lit(b).cast("bigint").alias("row_key")) for a, b in boundaries]
    return F.size(F.filter(F.array(*starts), lambda s: s <= at)) if starts else F.lit(0)


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with their ``shard`` (int, from 0) and ``slot`` (bigint, gapless from 0 in each shard).

    A text counts its UTF-8 bytes and one more; a null text counts as empty.
    Shards differ by little more than the longest text. Equal texts share a
    shard, unless a boundary would then miss its place by more than a
    twentieth of a shard; so a text that a third of all rows repeat is spread
    over several. Within a shard rows stand in random, repeatable order. Rows
    equal in id and text are interchangeable, and one task places them. With
    fewer texts than shards some shards stay empty; an empty table gives no
    rows. Columns named shard or slot are replaced.
    """
    checkpoint_root(docs.sparkSession)
    keys = docs.select(*_keys(id_col, text_col)).checkpoint()
    boundaries, total = find_boundaries(keys, shards)
    slices = int(total / shards // SLICE_BYTES) + 1
    place = [_shard(boundaries).alias("shard"), F.floor(F.col("row_key") / F.lit((1 << KEY_BITS) // slices + 1)).alias("slice")]
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = keys.select(*place).groupBy("shard", "slice").count()
    first = first.select("shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("row_key", "text_key"))
    moved = docs.select(F.struct("*").alias("doc"), *_keys(id_col, text_col)).select("doc", "text_key", "row_key", *place)
    placed = moved.withColumn("within", within).join(first, ["shard", "slice"])
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.col("shard"), (F.col("first") + F.col("within") - 1).alias("slot"))
