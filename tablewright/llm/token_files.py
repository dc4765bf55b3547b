"""Token ids on disk, compressed with a static range asymmetric numeral system.

One frequency table, counted over all texts, serves every block. A block holds
whole documents and is coded by itself: its ids lie in rows of ``lanes``
columns, and each column is one coder state; all states share one stream of
32-bit words, so numpy codes a row of ids at a time. Every ``CHECKPOINT`` rows
the block also records the states and the place in the stream, so that a long
block can be decoded from several places at once. A checksum covers its ids.

The folder holds two Parquet tables: ``frequencies`` (id, slots) and ``blocks``,
whose files follow one another in ascending document order. Spark writes and
reads both, so any store that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import END_OF_DOCUMENT, default_vocabulary, encoder, slices, text_sizes
from tablewright.sources.workspace import checkpoint_root

SLOT_BITS = 20
LOWEST = 1 << 31
MOST_LANES = 4096
CHECKPOINT = 64
#: Small enough that a block stays an ordinary object in the JVM's heap, which grows fast with larger ones.
BLOCK_IDS = 1 << 17
LANE_IDS = 128
TEXT_AT_ONCE = 2_000_000
#: About how much text a file holds at most.
FILE_BYTES = 256 << 20

PLACES = ["file", "block", "start", "doc_ids", "lengths", "n_ids"]
PLACE_SCHEMA = "file int, block int, start bigint, doc_ids array<{id}>, lengths array<bigint>, n_ids bigint"
CODED_SCHEMA = "lanes int, places array<bigint>, states binary, words binary, crc bigint"
CODED_TYPE = pa.schema([("lanes", pa.int32()), ("places", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()), ("crc", pa.int64())])


def slots_of(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to slots that add up to 2**SLOT_BITS, at least one for every id."""
    free = (1 << SLOT_BITS) - len(counts)
    if free < 0:
        raise ValueError(f"more than {1 << SLOT_BITS} ids")
    total = max(1, int(counts.sum()))
    slots = 1 + np.array([int(c) * free // total for c in counts], np.int64)
    slots[int(np.argmax(counts))] += (1 << SLOT_BITS) - slots.sum()
    return slots


class Coder:
    """Codes and decodes blocks of ids with one frequency table."""

    def __init__(self, slots: np.ndarray) -> None:
        self.size = slots.astype(np.uint64)
        self.begin = np.cumsum(self.size) - self.size
        self.owner = np.repeat(np.arange(len(slots), dtype=np.uint32), slots)

    def encode(self, ids: np.ndarray) -> dict:
        """The coded fields of a block; ``ids`` is not empty."""
        lanes = int(min(MOST_LANES, max(1, len(ids) // LANE_IDS)))
        rows = -(-len(ids) // lanes)
        grid = np.full(rows * lanes, np.argmax(self.size), np.uint32)
        grid[: len(ids)] = ids
        grid = grid.reshape(rows, lanes)
        state = np.full(lanes, LOWEST, np.uint64)
        bits, half = np.uint64(SLOT_BITS), np.uint64(32)
        words, marks = [], []
        for row in range(rows - 1, -1, -1):
            size, begin = self.size[grid[row]], self.begin[grid[row]]
            full = state >= size << np.uint64(63 - SLOT_BITS)
            words.append(state[full].astype("<u4"))
            state = np.where(full, state >> half, state)
            turn = state // size
            state = (turn << bits) + (state - turn * size) + begin
            if row % CHECKPOINT == 0:
                marks.append(state.astype("<u8"))
        sizes = np.cumsum([0, *(len(w) for w in words[::-1])])
        return {
            "lanes": lanes, "places": sizes[:-1:CHECKPOINT].tolist(), "states": np.concatenate(marks[::-1]).tobytes(),
            "words": np.concatenate(words[::-1]).tobytes(), "crc": zlib.crc32(ids.astype("<u4").tobytes()),
        }

    def decode_part(self, block: dict, part: int) -> np.ndarray:
        """The ids from checkpoint number ``part`` to the next."""
        lanes, at = block["lanes"], block["places"][part]
        rows = -(-block["n_ids"] // lanes)
        state = np.frombuffer(block["states"], "<u8")[part * lanes : (part + 1) * lanes].copy()
        words = np.frombuffer(block["words"], "<u4")
        bits, mask, half = np.uint64(SLOT_BITS), np.uint64((1 << SLOT_BITS) - 1), np.uint64(32)
        grid = np.empty((min(CHECKPOINT, rows - part * CHECKPOINT), lanes), np.uint32)
        for row in grid:
            slot = state & mask
            row[:] = ids = self.owner[slot]
            state = self.size[ids] * (state >> bits) + slot - self.begin[ids]
            low = np.flatnonzero(state < LOWEST)
            state[low] = state[low] << half | words[at : at + len(low)]
            at += len(low)
        return grid.ravel()

    def decode(self, block: dict) -> np.ndarray:
        """All ids of a block, checked against its checksum."""
        ids = np.concatenate([self.decode_part(block, i) for i in range(len(block["places"]))])[: block["n_ids"]]
        if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc"]:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        return ids


def _release() -> None:
    """Give back what a task no longer uses: workers wait for their next task, more of them than there are cores."""
    pa.default_memory_pool().release_unused()


def _blocks_of_ids(docs: DataFrame, vocabulary: str, files: int) -> DataFrame:
    """The documents (id, text) as blocks of ids in ascending order, each block's ids lightly compressed for the time being."""
    schema = PLACE_SCHEMA.format(id=docs.schema["id"].dataType.simpleString())

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        end, file, block, start = np.array([END_OF_DOCUMENT], "<u4").tobytes(), TaskContext.get().partitionId(), 0, 0
        keys_held: list = []
        ids_held: list[bytes] = []
        size = 0

        def close(kind: pa.DataType) -> pa.RecordBatch:
            row = [file, block, start, keys_held, [len(x) // 4 for x in ids_held], size // 4, zstandard.compress(b"".join(ids_held), 1)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], [*PLACES, "ids"])

        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for a, b in slices(text_sizes(texts), TEXT_AT_ONCE):
                for key, ids in zip(keys[a:b].to_pylist(), known.encode(texts[a:b]), strict=True):
                    keys_held.append(key)
                    ids_held.append(ids + end)
                    size += len(ids_held[-1])
                    if size >= 4 * BLOCK_IDS:
                        yield close(keys.type)
                        start, block, size = start + size // 4, block + 1, 0
                        keys_held, ids_held = [], []
        if ids_held:
            yield close(keys.type)
        _release()

    ordered = docs.repartitionByRange(files, "id", F.xxhash64("text")).sortWithinPartitions("id")
    return ordered.mapInArrow(gathered, f"{schema}, ids binary").checkpoint()


def _unpack(ids: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids.as_py()), "<u4")


def _count_ids(blocks: DataFrame, size: int) -> np.ndarray:
    """How often each id below ``size`` occurs in all blocks."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # this worker has no more texts to encode
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(_unpack(ids), minlength=size)
        there = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(there), pa.array(counts[there])], ["id", "n"])
        _release()

    per_id = blocks.select("ids").mapInArrow(counted, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(size, np.int64)
    for row in per_id.collect():  # one row for each id of the vocabulary at most
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", files: int | None = None
) -> None:
    """Write the ids of every text, each with an end mark, to a new folder ``path`` in ascending ``id_col`` order.

    A null text counts as empty: only the end mark. Rows without id come
    first; rows that share an id follow one another. An empty table gives
    files without blocks. Other columns are ignored. Without a number of
    ``files``, there are as many as shuffle partitions, or more for much text.
    """
    spark, vocabulary = docs.sparkSession, vocabulary or default_vocabulary()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    checkpoint_root(spark)
    if not files:
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // FILE_BYTES)
    blocks = _blocks_of_ids(docs, vocabulary, files)
    slots = slots_of(_count_ids(blocks, encoder(vocabulary).vocabulary_size))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(slots)], "id int, slots int").write.parquet(f"{path}/frequencies")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(slots)
        for batch in batches:
            for i in range(batch.num_rows):
                fields = pa.RecordBatch.from_pylist([coder.encode(_unpack(batch.column("ids")[i]))], CODED_TYPE)
                yield pa.record_batch([*batch.select(PLACES).slice(i, 1).columns, *fields.columns], [*PLACES, *CODED_TYPE.names])
        _release()

    schema = PLACE_SCHEMA.format(id=docs.schema["id"].dataType.simpleString())
    blocks.mapInArrow(coded, f"{schema}, {CODED_SCHEMA}").write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the folder, decoded block by block.

    ``ids`` holds little-endian unsigned 32-bit integers, end mark included;
    ``start`` counts the ids of all documents before it.
    """
    # One row for each id of the vocabulary.
    table = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    slots = np.array([r["slots"] for r in table], np.int64)
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(slots)
        for batch in batches:
            for i in range(batch.num_rows):
                block = {k: batch.column(k)[i].as_py() for k in ("n_ids", "lanes", "places", "states", "words", "crc")}
                ids = coder.decode(block).astype("<u4")
                lengths = batch.column("lengths")[i].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(lengths)
                starts = ends - lengths + batch.column("start")[i].as_py()
                keys = batch.column("doc_ids")[i].values
                for a, b in slices(lengths.tolist(), BLOCK_IDS // 4):
                    first = ends[a] - lengths[a]
                    offsets = 4 * (np.append(first, ends[a:b]) - first).astype(np.int32)
                    its_ids = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(ids[first : ends[b - 1]].copy())])
                    file = pa.array(np.full(b - a, batch.column("file")[i].as_py(), np.int32))
                    yield pa.record_batch([file, keys[a:b], pa.array(starts[a:b]), its_ids], ["file", "doc_id", "start", "ids"])
        _release()

    per_file = blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each file, whose number the writer was given.
    shifts = F.broadcast(per_file.select("file", F.coalesce(before, F.lit(0)).alias("shift")))
    docs = blocks.mapInArrow(unpacked, f"file int, doc_id {kind}, start bigint, ids binary")
    return docs.join(shifts, "file").select("doc_id", (F.col("start") + F.col("shift")).alias("start"), "ids")
