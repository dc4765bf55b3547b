"""Packing documents into training sequences by hierarchical best fit.

Every partition packs its own pieces, longest first, each into the fullest
sequence that still has room. Sequences that no remaining piece could enter
are done; the others go on as items of a next round with fewer partitions,
where they fill one another, until one small group is left or a round finds
nothing more to join. Only lengths and places are moved, never token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import END_OF_DOCUMENT, default_vocabulary, encoder, slices, text_sizes
from tablewright.sources.workspace import checkpoint_root

CAPACITY = 4096
#: Items that one task packs in one go.
GROUP_ITEMS = 4_000
FAN_IN = 8
TEXT_AT_ONCE = 4_000_000


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document's ids, end mark included, cut only where longer than ``capacity``.

    A null text counts as empty: one piece that holds the end mark.
    """
    vocabulary = vocabulary or default_vocabulary()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for a, b in slices(text_sizes(texts), TEXT_AT_ONCE):
                rows, found = [], []
                for i, ids in enumerate(known.encode(texts[a:b]), a):
                    raw = memoryview(ids + end)
                    for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                        part = raw[at : at + 4 * capacity]
                        rows.append(i)
                        found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                piece, start, length, crc = (np.array(x, np.int64) for x in zip(*found, strict=True))
                columns = [keys.take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
                yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, each into the bin with the least room that suffices."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    n = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            at, room, n = n, capacity, n + 1
        bins[item], offsets[item] = at, capacity - room
        if room > size:
            open_bins[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets


def _merge(batches: pa.Table, capacity: int) -> pa.Table:
    """Pack the table's items (used, members) into bins of the same form."""
    used = batches["used"].to_numpy()
    bins, offsets = best_fit(used, capacity)
    members = batches["members"].combine_chunks()
    members = members if isinstance(members, pa.Array) else members.chunk(0)
    counts = np.diff(members.offsets.to_numpy())
    flat = members.flatten()
    order = np.argsort(np.repeat(bins, counts), kind="stable")
    place = flat.field("offset").to_numpy(zero_copy_only=False) + np.repeat(offsets, counts)
    names = [f.name for f in flat.type]
    moved = pa.StructArray.from_arrays([pa.array(place) if k == "offset" else flat.field(k) for k in names], names).take(pa.array(order))
    ends = np.cumsum(np.bincount(bins, counts))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), moved)
    return pa.table({"used": np.bincount(bins, used).astype(np.int64), "members": lists})


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: its sequence, and its place there.

    Sequences hold up to ``capacity`` without gaps. Every piece needs a length
    from 1 to ``capacity``. Sequence ids are unique, not dense. An empty table
    gives no rows.
    """
    checkpoint_root(pieces.sparkSession)
    columns = pieces.columns
    member = F.struct(*columns, F.lit(0).cast("bigint").alias("offset"))
    items = pieces.select(F.col(length_col).cast("bigint").alias("used"), F.array(member).alias("members")).checkpoint()
    done = [items.where(F.col("used") >= capacity)]
    left = items.where(F.col("used") < capacity)
    schema = ", ".join(f"{name} {kind}" for name, kind in items.dtypes)
    n, tasks = left.count(), 0
    while n:
        tasks = max(1, -(-n // GROUP_ITEMS), tasks // FAN_IN)
        spread = F.pmod(F.xxhash64("members"), F.lit(tasks)).alias("task")
        packed = left.select("used", "members", spread).groupBy("task").applyInArrow(
            lambda batch: _merge(batch, capacity), schema
        ).checkpoint()
        # What not even the smallest bin would fit into is as full as it gets.
        least, bins = packed.agg(F.min("used"), F.count("*")).first()
        final = (F.col("used") + least > capacity) | F.lit(tasks == 1 or bins > 0.99 * n)
        done.append(packed.where(final))
        left = packed.where(~final)
        n = left.count()
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionByName(part)
    numbered = sequences.select("members", F.monotonically_increasing_id().alias("sequence_id"))
    rows = numbered.select("sequence_id", F.explode("members").alias("m"))
    return rows.select(*[F.col("m")[c].alias(c) for c in columns], "sequence_id", F.col("m.offset").alias("offset"))


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    Null and empty texts give one piece, the end mark. Repeated rows are
    packed once each; rows without id are packed too.
    """
    packed = pack_pieces(token_pieces(docs, capacity, vocabulary, id_col, text_col), capacity)
    return packed.withColumnRenamed("id", id_col)
