"""Spelling variants: frequent words that differ from a far more frequent one by one letter.

Every word has a path: how many of its letters fall into each of ``LEVELS``
letter groups, one group after the other. Paths form a trie. Two words that
differ by one letter have paths that agree but for at most one surplus and one
deficit of one, so a search that walks down the trie with that budget reaches
all near words of a word and few others; these are compared letter by letter.

Spark splits the trie at a depth where its subtrees are small, sends each word
to every subtree that its budget lets it enter, and searches the subtrees side
by side. A task sums up what it finds for each word, so a word with very many
near words costs one row for each subtree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.workspace import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A word is a variant of a near word that occurs at least so many times as often.
TIMES = 5
LEVELS = 16
#: Counts above this one are taken as this one, so that each fits a byte.
MOST = 250
SUBTREE_WORDS = 1 << 14
BLOCK_PAIRS, PATHS_AT_ONCE = 1 << 17, 1 << 12


def frequent_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, with A to Z in lower case, that are long and frequent enough."""
    words = docs.select(F.explode(F.split(F.col(text_col).cast("string"), f"[^{LETTERS}]+")).alias("word"))
    as_written = words.where(F.length("word") >= least_letters).groupBy("word").count()
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return as_written.groupBy(lower.alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)


def letter_groups(words: DataFrame) -> np.ndarray:
    """The group of each Latin-1 letter; all groups hold about the same number of letters of ``words``."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    counts = np.zeros(256, np.int64)
    for letter, n in letters.where("letter <> ''").collect():  # at most 256 rows
        counts[ord(letter)] = n
    groups, load = np.zeros(256, np.uint8), np.zeros(LEVELS)
    for letter in np.argsort(-counts, kind="stable"):
        groups[letter] = np.argmin(load)
        load[groups[letter]] += counts[letter] + 1e-6
    return groups


def _flat(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of ``words`` in a row, as Latin-1, and the length of each word."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.array([len(x) for x in texts], np.int64)


def paths(words: pa.Array, groups: np.ndarray) -> np.ndarray:
    """A row for each word: how many of its letters each group has."""
    letters, lengths = _flat(words)
    cell = np.repeat(np.arange(len(lengths)) * LEVELS, lengths) + groups[letters]
    return np.minimum(np.bincount(cell, minlength=len(lengths) * LEVELS), MOST).astype(np.uint8).reshape(-1, LEVELS)


def _visits(path: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The nodes at ``depth`` that each path can enter with a surplus and a deficit of one: (rows, nodes, whether it is their own)."""
    steps = [np.zeros(depth, np.int16)]
    unit = np.eye(depth, dtype=np.int16)
    steps += [*unit, *-unit] + [unit[i] - unit[j] for i in range(depth) for j in range(depth) if i != j]
    for step in steps:
        node = path[:, :depth] + step
        rows = np.flatnonzero(((node >= 0) & (node <= MOST)).all(1))
        yield rows, node[rows].astype(np.uint8), not step.any()


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def _grouped(paths_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct paths, all rows in the order of their path, and where the rows of each path begin."""
    distinct, which = np.unique(paths_, axis=0, return_inverse=True)
    which = which.ravel()
    return distinct, np.argsort(which, kind="stable"), np.append(0, np.cumsum(np.bincount(which, minlength=len(distinct))))


def search(stored: np.ndarray, asked: np.ndarray, pairs_at_once: int = BLOCK_PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``asked``, row of ``stored``) whose paths differ by at most one surplus and one deficit."""
    leaves, leaf_rows, leaf_ends = _grouped(stored)
    node, levels = np.zeros(len(leaves), np.int64), []
    for level in range(LEVELS):  # leaves are sorted, so at the last level a node's number is that of its leaf
        children, node = np.unique(node * 256 + leaves[:, level], return_inverse=True)
        levels.append(children)
    wanted, asked_rows, asked_ends = _grouped(asked)
    for begin in range(0, len(wanted), PATHS_AT_ONCE):
        path = wanted[begin : begin + PATHS_AT_ONCE].astype(np.int64)
        who, at = np.arange(len(path)), np.zeros(len(path), np.int64)
        more, less = np.zeros(len(path), bool), np.zeros(len(path), bool)
        for level, children in enumerate(levels):
            reached = []
            for step, free in ((0, np.arange(len(who))), (1, np.flatnonzero(~more)), (-1, np.flatnonzero(~less))):
                count = path[who[free], level] + step
                key = at[free] * 256 + count
                child = np.minimum(np.searchsorted(children, key), len(children) - 1)
                hit = (children[child] == key) & (count >= 0)
                go = free[hit]
                reached.append((who[go], child[hit], more[go] | (step > 0), less[go] | (step < 0)))
            who, at, more, less = (np.concatenate(x) for x in zip(*reached))
        who += begin
        across = leaf_ends[at + 1] - leaf_ends[at]
        ends = np.cumsum((asked_ends[who + 1] - asked_ends[who]) * across)
        for first in range(0, int(ends[-1]) if len(ends) else 0, pairs_at_once):
            pair = np.arange(first, min(first + pairs_at_once, ends[-1]))
            visit = np.searchsorted(ends, pair, "right")
            left = ends[visit] - pair - 1
            yield asked_rows[asked_ends[who[visit]] + left // across[visit]], leaf_rows[leaf_ends[at[visit]] + left % across[visit]]


def one_letter_apart(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Whether one letter inserted, deleted or replaced turns each row of ``a`` into that of ``b``; rows are padded with zeros."""
    swap = (a_size < b_size)[:, None]
    long, short = np.where(swap, b, a), np.where(swap, a, b)
    differs = long != short
    first = np.argmax(differs, axis=1)
    rest = (long[:, 1:] != short[:, :-1]) & (np.arange(a.shape[1] - 1) >= first[:, None])
    gap = np.abs(a_size - b_size)
    return np.where(gap == 0, differs.sum(1) == 1, (gap == 1) & ~rest.any(1))


def near_words(table: pa.Table, groups: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each word of ``table`` (word, n, own): its near words among those marked ``own``, as their number and the most frequent one."""
    table = table.combine_chunks().sort_by("word")
    words, n, own = table["word"].combine_chunks(), table["n"].to_numpy(), table["own"].to_numpy(zero_copy_only=False)
    letters, sizes = _flat(words)
    starts, path = np.cumsum(sizes) - sizes, paths(words, groups)
    count, best = np.zeros(len(n), np.int64), np.full(len(n), -1)
    low = 1
    while own.any() and low <= sizes[own].max():
        high = max(2 * low, 32)  # words of similar length, so that padding stays in proportion
        stored = np.flatnonzero(own & (sizes >= low) & (sizes < high))
        asked = np.flatnonzero((sizes >= low - 1) & (sizes <= high))
        padded = np.zeros((len(asked), high + 1), np.uint8)
        row = np.repeat(np.arange(len(asked)), sizes[asked])
        column = np.arange(len(row)) - np.repeat(np.cumsum(sizes[asked]) - sizes[asked], sizes[asked])
        padded[row, column] = letters[starts[asked][row] + column]
        place = np.searchsorted(asked, stored)
        most = max(1, BLOCK_PAIRS * 32 // high)
        for a, b in search(path[stored], path[asked], most) if len(stored) else ():
            near = one_letter_apart(padded[a], padded[place[b]], sizes[asked[a]], sizes[stored[b]])
            a, b = asked[a[near]], stored[b[near]]
            np.add.at(count, a, 1)
            # Rows are in code-point order: of equally frequent words the first wins.
            order = np.lexsort((-b, n[b], a))
            last = np.flatnonzero(np.append(a[order][1:] != a[order][:-1], True)[: len(a)])
            a, b = a[order][last], b[order][last]
            better = (best[a] < 0) | (n[b] > n[best[a]]) | (n[b] == n[best[a]]) & (b < best[a])
            best[a[better]] = b[better]
        low = high
    found = np.flatnonzero(count)
    yield pa.record_batch({"word": words.take(found), "near": pa.array(count[found]), "form": words.take(best[found]), "form_n": pa.array(n[best[found]])})


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), in which each word stands once.

    ``n_near`` counts the words that are one letter away. ``form`` is the most
    frequent of them (of equals the first in code-point order) if it occurs at
    least ``times`` times as often as the word, which is then taken for a
    misspelling of it; else null. ``root`` is where the forms of forms end, the
    word itself if it has none. Words hold Latin-1 letters only. An empty table
    gives no rows.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    groups = letter_groups(words)

    def with_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("path", _binary(paths(batch["word"], groups)))

    trie = words.mapInArrow(with_path, "word string, n bigint, path binary").checkpoint()
    depth = 1
    while depth < LEVELS and (trie.groupBy(F.substring("path", 1, depth)).count().agg(F.max("count")).first()[0] or 0) > SUBTREE_WORDS:
        depth += 1

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = np.frombuffer(b"".join(batch["path"].to_pylist()), np.uint8).reshape(-1, LEVELS)
            for rows, nodes, own in _visits(path, depth):
                part = batch.select(["word", "n"]).take(pa.array(rows))
                yield part.append_column("node", _binary(nodes)).append_column("own", pa.array(np.full(len(rows), own)))

    sent = trie.mapInArrow(visits, "word string, n bigint, node binary, own boolean")
    found = sent.groupBy("node").applyInArrow(lambda t: pa.Table.from_batches(near_words(t, groups)), "word string, near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    is_variant = -F.col("best.less") >= times * F.col("n")
    known = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.form")).alias("form"), F.when(is_variant, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    return known.join(_roots(known), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(known: DataFrame) -> DataFrame:
    """(word, root) of every word with a form. Each step doubles how far a word has been followed; counts grow along the way, so it ends soon."""
    roots = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.join(roots.toDF("root", "next"), "root", "left")
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root")).checkpoint()
