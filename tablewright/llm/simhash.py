"""Near-duplicate documents by SimHash, with Golay-code keys for the search.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints
that differ in few bits must be found without comparing all of them. The
binary Golay code places every 23-bit word within 3 bits of exactly one of
4096 code words. Decoding a segment and its 23 neighbours at one bit gives the
segment one to six code-word indices, and two segments at most 2 bits apart
always share one: the word half way between them decodes to it.

Keys: segments A and B have 23 bits, C has the other 18. Of 4 differing bits

- A and B may have at most 2 each: they share a code word in A and one in B;
- or A has 3 or more, so B and C have at most 1 together: either B is equal,
  or C is equal and B shares a code word; likewise with A and B exchanged.

Each case is a key of 23 bits or more, so buckets stay small; the fingerprints
in a bucket are compared bit by bit. Copies share one fingerprint, so only
distinct fingerprints are keyed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rows import ROW_KEY, row_key
from tablewright.operators.graph import connected_components
from tablewright.sources.workspace import checkpoint_root

SEED = 42
SHINGLE_WORDS = 4
MOST_BITS = 4
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
LENGTH, CHECK_BITS = 23, 11
LOW = (1 << LENGTH) - 1
#: A bucket with more fingerprints than this is compared in blocks, each pair of blocks on its own.
BLOCK = 4096


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; 0 if it has no word.

    A-Z are lower-cased; words are runs without ASCII white space. A text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first, last = np.concatenate(([0], ends[: n - 1])).tolist(), (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(first, last, strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row, fp: bigint) of every row of ``docs``; ``row`` is a key that tells rows with other ids or texts apart."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([text_fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(marks.view(np.int64))], ["id", "row", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), row_key(id_col, text_col).alias("row"), F.col(text_col).cast("string"))
    return rows.mapInArrow(hashed, f"id {kind}, row {ROW_KEY}, fp bigint")


def _remainders(words: np.ndarray) -> np.ndarray:
    """What is left of each 23-bit word after division by the generator polynomial."""
    words = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


def _corrections() -> np.ndarray:
    """For each remainder, the error pattern of at most 3 bits that leaves it; the code is perfect, so each has one."""
    bits = [0, *(1 << i for i in range(LENGTH))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table = np.zeros(1 << CHECK_BITS, np.int64)
    table[_remainders(errors)] = errors
    return table


def codeword_indices(segments: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """(n, 6) indices of the code words near each 23-bit segment; -1 fills the rest.

    Two segments at most 2 bits apart share an index.
    """
    table = _corrections() if table is None else table
    around = segments[:, None] ^ np.array([0, *(1 << i for i in range(LENGTH))])
    index = np.sort((around ^ table[_remainders(around)]) >> CHECK_BITS, axis=1)
    index[:, 1:][index[:, 1:] == index[:, :-1]] = -1
    return -np.sort(-index, axis=1)[:, :6]


def search_keys(prints: np.ndarray, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs; fingerprints at most 4 bits apart share a key."""
    prints = prints.view(np.uint64)
    a, b, c = ((prints >> np.uint64(s) & np.uint64(m)).astype(np.int64) for s, m in ((0, LOW), (LENGTH, LOW), (2 * LENGTH, LOW)))
    near_a, near_b = codeword_indices(a, table), codeword_indices(b, table)
    rows, keys = [], []

    def add(kind: int, values: np.ndarray, there: np.ndarray) -> None:
        rows.append(np.nonzero(there)[0])
        keys.append((values | kind << 60)[there])

    joint = near_a[:, :, None] << 12 | near_b[:, None, :]
    add(0, joint.reshape(len(a), -1), ((near_a >= 0)[:, :, None] & (near_b >= 0)[:, None, :]).reshape(len(a), -1))
    for kind, same, near in ((1, b, near_b), (2, a, near_a)):
        add(kind, same[:, None], np.ones((len(a), 1), bool))
        add(kind + 2, c[:, None] << 12 | near, near >= 0)
    return np.concatenate(rows), np.concatenate(keys)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed fingerprints. Counted unsigned: of a negative number, numpy counts the bits of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _reach(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of a bucket, one fewer than it has members."""
    rest = prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _apart(rest, at) <= most_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), at), found
                queue.extend(found)


def _links(key: np.ndarray, fp: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    for i in np.flatnonzero(sizes > 16):
        yield from _reach(fp[starts[i] : starts[i] + sizes[i]], most_bits)
    small = np.repeat(sizes <= 16, sizes)
    key, fp = key[small], fp[small]
    for lag in range(1, min(16, len(key))):
        same = key[lag:] == key[:-lag]
        if not same.any():
            break
        a, b = fp[:-lag][same], fp[lag:][same]
        near = _apart(a, b) <= most_bits
        yield a[near], b[near]


def near_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``prints`` (fp, distinct) at most ``most_bits`` <= 4 bits apart.

    Groups of close fingerprints are joined by chains and stars, not by all their pairs.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("the keys find up to 4 differing bits")
    checkpoint_root(prints.sparkSession)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _corrections()
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(fp), 5000):
                rows, keys = search_keys(fp[at : at + 5000], table)
                yield pa.record_batch([pa.array(keys), pa.array(fp[at : at + 5000][rows])], ["key", "fp"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each bucket; a bucket beyond a block leaves as pairs of blocks, to be compared apart."""

        def out(a: np.ndarray, b: np.ndarray, key=None, i: int = -1, j: int = -1) -> pa.RecordBatch:
            full = lambda x: pa.array(np.full(len(a), x))
            return pa.record_batch([pa.array(a), pa.array(b), full(0 if key is None else key), full(i), full(j)], ["a", "b", "key", "i", "j"])

        def settle(key: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            for start, size in zip(starts[sizes > BLOCK], sizes[sizes > BLOCK], strict=True):
                blocks = [fp[at : min(at + BLOCK, start + size)] for at in range(start, start + size, BLOCK)]
                for i in range(len(blocks)):
                    for j in range(i, len(blocks)):
                        for x in {i, j}:
                            yield out(blocks[x], blocks[x], key[start], i, j)
            small = np.repeat(sizes <= BLOCK, sizes)
            found = list(_links(key[small], fp[small], most_bits)) if small.any() else []
            if found:
                yield out(*(np.concatenate(x) for x in zip(*found, strict=True)))

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            key, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(key):
                continue
            if held and held[-1][0][-1] != key[0]:
                yield from settle(*(np.concatenate(x) for x in zip(*held, strict=True)))
                held = []
            # The last bucket of a batch may go on in the next one.
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield from settle(*(np.concatenate(x) for x in zip(*held, (key[:cut], fp[:cut]), strict=True)))
                held = []
            held.append((key[cut:], fp[cut:]))
        if held:
            yield from settle(*(np.concatenate(x) for x in zip(*held, strict=True)))

    def blocks(key: tuple, batches: pa.Table) -> pa.Table:
        found = list(_reach(np.unique(batches["a"].to_numpy()), most_bits))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2
        return pa.table({"a": a, "b": b})

    keys = prints.select("fp").mapInArrow(keyed, "key bigint, fp bigint")
    first = (
        keys.repartition("key").sortWithinPartitions("key")
        .mapInArrow(linked, "a bigint, b bigint, key bigint, i bigint, j bigint").checkpoint()
    )
    large = first.where("i >= 0").groupBy("key", "i", "j").applyInArrow(blocks, "a bigint, b bigint")
    return first.where("i < 0").select("a", "b").unionByName(large)


def _grouped(docs: DataFrame, shingle: int, most_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(id, row, fp, first) of every row; ``first`` names the row with its component's smallest id."""
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs, shingle, id_col, text_col).checkpoint()
    least = lambda c: F.min(c).alias("first")
    prints = marked.groupBy("fp").agg(least(F.struct(F.col("id").isNull().alias("none"), "id", "row")))
    roots = connected_components(near_fingerprints(prints, most_bits)).toDF("fp", "root")
    placed = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    members = placed.select("fp", "root").join(placed.groupBy("root").agg(least("first")), "root").select("fp", "first")
    return marked.join(members, "fp")


def simhash_components(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of every document; documents linked, directly or through others, share a component.

    ``component_id`` is the smallest id of the component, null only if none of
    its documents has one. Null, empty and wordless texts have fingerprint
    zero and are linked like any others. Repeated rows each get a row. Other
    columns are ignored; an empty table gives no rows.
    """
    return _grouped(docs, shingle, most_bits, id_col, text_col).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    A row that is there more than once stays once. Rows without id stay only
    where no row of their component has one.
    """
    kept = _grouped(docs, shingle, most_bits, id_col, text_col).select("first.row").distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))
    return rows.join(kept, "row").dropDuplicates(["row"]).select("doc.*")
