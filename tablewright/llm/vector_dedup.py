"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the space at random: a node projects its vectors on a random
direction and parts them at the median. Vectors close to the split go to both
sides, so that near pairs are seldom torn apart, and every tree tears others.
Vectors are compared only within leaves. Links found there are united into
components, and each component is then compared exactly, in blocks, to count
every vector's links, those that no leaf had together included.

The trees are fitted on a bounded sample; every vector is sent through them.
Where a node has too few sample vectors to be split further but stands for too
many vectors, it is cut along several directions of its own, each cut applying
to all parts of the node. Leaves therefore keep their size however many vectors
there are: a billion vectors make about a hundred copies of each, over all trees.
Leaves that still hold more than a block, and components that do, are compared
as pairs of blocks, each in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.graph import connected_components
from tablewright.sources.workspace import checkpoint_root

LEAST_COSINE = 0.9
#: So many that over a billion vectors more than nine in ten pairs at the least cosine share a leaf of some tree.
TREES = 8
#: Share of a node's vectors, on either side of the median, that go to both sides.
OVERLAP = 0.05
SAMPLE_VECTORS = 20_000
#: Fewer sample vectors of a node are not split.
FEWEST_SAMPLED = 32
LEAF_VECTORS = 1_000
BLOCK = 2_000


@dataclass
class Tree:
    """Nodes in one array each; a child below zero is end number -child - 1.

    An end has ``depth`` further cuts, the first of them number ``start``.
    """

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    start: np.ndarray
    depth: np.ndarray
    cuts: np.ndarray
    cut_low: np.ndarray
    cut_high: np.ndarray

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row of ``x`` falls into."""
        rows, nodes = np.arange(len(x)), np.full(len(x), 0 if len(self.directions) else -1)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        while len(rows):
            end = nodes < 0
            ends.append((rows[end], -nodes[end] - 1))
            rows, nodes = rows[~end], nodes[~end]
            at = np.einsum("ij,ij->i", x[rows], self.directions[nodes])
            left, right = at <= self.high[nodes], at >= self.low[nodes]
            rows, nodes = np.r_[rows[left], rows[right]], np.r_[self.children[nodes[left], 0], self.children[nodes[right], 1]]
        rows, end = (np.concatenate(v) for v in zip(*ends, strict=True))
        sides, level = np.ones(len(rows), np.int64), 0
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(rows):
            cut = self.depth[end] > level
            done.append((rows[~cut], end[~cut] << 32 | sides[~cut]))
            rows, end, sides = rows[cut], end[cut], sides[cut]
            cut = self.start[end] + level
            at = np.einsum("ij,ij->i", x[rows], self.cuts[cut])
            left, right = at <= self.cut_high[cut], at >= self.cut_low[cut]
            rows, end, sides = np.r_[rows[left], rows[right]], np.r_[end[left], end[right]], np.r_[2 * sides[left], 2 * sides[right] + 1]
            level += 1
        return tuple(np.concatenate(v) for v in zip(*done, strict=True))


def grow_tree(sample: np.ndarray, leaf_size: float, overlap: float, seed: int) -> Tree:
    """Split ``sample`` until a leaf stands for about ``leaf_size`` of its vectors, which may be less than one."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    directions, low, high, children, start, depth = [], [], [], [], [], []
    cuts, cut_low, cut_high = [np.zeros((0, width), np.float32)], [np.zeros(0)], [np.zeros(0)]

    def end(rows: np.ndarray) -> int:
        start.append(sum(map(len, cut_low)))
        levels = int(np.ceil(np.log(len(rows) / leaf_size) / -np.log(0.5 + overlap))) if len(rows) > leaf_size else 0
        some = sample[rng.permutation(rows)[: min(levels, 30) + 1]]
        # Directions within the node's own spread, at right angles, so that each cut parts what the others leave together.
        across = np.linalg.qr((some[1:] - some[0]).T)[0].T.astype(np.float32)
        at = sample[rows] @ across.T
        spread = at.std(0)
        across, at, spread = across[spread > 1e-9], at[:, spread > 1e-9], spread[spread > 1e-9]
        # This many standard deviations beside the median lies the share ``overlap`` of a normal distribution.
        room = overlap * np.sqrt(2 * np.pi) * spread
        cuts.append(across)
        cut_low.append(np.median(at, 0) - room if len(across) else np.zeros(0))
        cut_high.append(np.median(at, 0) + room if len(across) else np.zeros(0))
        depth.append(len(across))
        return -len(depth)

    def split(rows: np.ndarray) -> int:
        if len(rows) <= max(leaf_size, FEWEST_SAMPLED):
            return end(rows)
        # Random directions within the node's own spread: between two of its vectors.
        ends = sample[rng.choice(rows, 2, replace=False)]
        at = sample[rows] @ (ends[0] - ends[1])
        bounds = np.quantile(at, [0.5 - overlap, 0.5 + overlap])
        left, right = rows[at <= bounds[1]], rows[at >= bounds[0]]
        if max(len(left), len(right)) > 0.9 * len(rows):
            return end(rows)
        node = len(directions)
        directions.append(ends[0] - ends[1])
        low.append(bounds[0])
        high.append(bounds[1])
        children.append([0, 0])
        children[node] = [split(left), split(right)]
        return node

    split(np.arange(len(sample)))
    return Tree(
        np.array(directions, np.float32).reshape(-1, width), np.array(low), np.array(high), np.array(children, np.int64).reshape(-1, 2),
        np.array(start), np.array(depth), np.concatenate(cuts), np.concatenate(cut_low), np.concatenate(cut_high),
    )


def _units(lists: pa.Array, width: int) -> np.ndarray:
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    x = x / np.abs(x).max(1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(x: np.ndarray, ids: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of near vectors, one fewer than it has members."""
    busy = [(x[at : at + 500] @ x.T >= least).sum(1) > 1 for at in range(0, len(x), 500)]
    rest = np.flatnonzero(np.concatenate(busy))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            found = x[rest] @ x[at] >= least
            if found.any():
                hit, rest = rest[found], rest[~found]
                yield np.full(len(hit), ids[at]), ids[hit]
                queue.extend(hit)


def near_vectors(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, trees: int = TREES, sample: int = SAMPLE_VECTORS,
    leaf_size: int = LEAF_VECTORS, overlap: float = OVERLAP, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other rows at ``least_cosine`` or above,
    ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the rows that carry it. Vectors that are null, zero, of another
    length than most or hold a null or non-finite component link with nothing,
    nor do rows without id. Copies are compared once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    # Vectors stored in single precision are sent as they are; all reckoning is in double precision.
    kind = vectors.schema[vector_col].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(kind).alias("x"))
    widths = rows.where(F.col("x").isNotNull()).groupBy(F.size("x").alias("w")).count().orderBy(F.desc("count"), "w").first()
    width = widths["w"] if widths else 0
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = (F.size("x") == width) & F.forall("x", finite) & F.exists("x", lambda v: v != 0) & F.col("id").isNotNull()
    rows = rows.withColumn("x", F.when(sound, F.col("x")))
    classes = rows.where(F.col("x").isNotNull()).groupBy("x").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    n = classes.count()
    picked = classes.orderBy(F.xxhash64("node")).limit(sample).select("x").toArrow()["x"].combine_chunks() if n else pa.array([], pa.list_(pa.float64()))
    points = _units(picked, width) if n else np.zeros((0, max(1, width)))
    forest = [grow_tree(points, leaf_size * len(points) / n, overlap, seed) for seed in range(trees)] if n else []
    shared = spark.sparkContext.broadcast(forest)  # as large as the sample allows

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Slices of the batches with (row, leaf) of one tree."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                x = _units(part.column("x"), width)
                for number, tree in enumerate(shared.value):
                    row, leaf = tree.leaves(x)
                    yield part, row, leaf | number << 52

    def counted_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, leaf in routed(batches):
            yield pa.record_batch([pa.array(v) for v in np.unique(leaf, return_counts=True)], ["leaf", "members"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, leaf in routed(batches):
            taken = part.take(pa.array(row))
            yield pa.record_batch([pa.array(leaf), taken.column("node"), taken.column("x")], ["leaf", "node", "x"])

    def compared(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["node"].to_numpy(), return_index=True)
        x = _units(table["x"].combine_chunks(), width)[first]
        found = list(_linked(x, ids, least_cosine))
        a, b = (np.concatenate(v) for v in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2
        return pa.table({"a": a, "b": b})

    vectors_once = classes.select("node", "x")
    large = vectors_once.mapInArrow(counted_leaves, "leaf bigint, members bigint").groupBy("leaf").agg(F.sum("members").alias("members"))
    large = large.where(F.col("members") > 2 * BLOCK).select("leaf", F.ceil(F.col("members") / BLOCK).alias("blocks")).checkpoint()
    leaves = vectors_once.mapInArrow(sent, f"leaf bigint, node bigint, x {kind}")
    if not large.isEmpty():
        # A vector of one block of a large leaf meets every block of it once.
        own = F.pmod(F.xxhash64("node"), F.col("blocks"))
        meets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
        leaves = leaves.join(large, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("bigint"))).select("leaf", "node", "x", own.alias("own"), meets)
        leaves = leaves.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    groups = [c for c in ("leaf", "i", "j") if c in leaves.columns]
    roots = connected_components(leaves.select(*groups, "node", "x").groupBy(*groups).applyInArrow(compared, "a bigint, b bigint")).checkpoint()

    sizes = roots.groupBy("root").agg(F.min("node").alias("component_id"), F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK)
    placed = classes.join(roots, "node").join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), blocks))
    # Small components share a task; each block of a large one meets every block of it.
    tasks = max(1, n // BLOCK)
    met = placed.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other")).withColumn(
        "task", F.when(blocks > 1, F.xxhash64("root", "own", "other")).otherwise(F.pmod(F.xxhash64("root"), F.lit(tasks)))
    )
    # In its task a block is counted against the other: the vectors that another block sends there.
    met = met.select("task", "root", "node", "x", "copies", F.lit(True).alias("counted")).unionByName(
        placed.where(blocks > 1).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("asks")).select(
            F.xxhash64("root", "asks", "own").alias("task"), "root", "node", "x", "copies", F.lit(False).alias("counted")
        )
    )

    def counted(table: pa.Table) -> pa.Table:
        root, node, copies, asks = (table[c].to_numpy() for c in ("root", "node", "copies", "counted"))
        x = _units(table["x"].combine_chunks(), width)
        order = np.argsort(root, kind="stable")
        ids, links = [], []
        for part in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
            left = part[asks[part]]
            right = part[~asks[part]] if not asks[part].all() else part
            near = x[left] @ x[right].T >= least_cosine
            near |= node[left][:, None] == node[right][None, :]  # copies are equal, whatever rounding says
            ids.append(node[left])
            links.append(near @ copies[right])
        return pa.table({"node": np.concatenate(ids), "links": np.concatenate(links).astype(np.int64)})

    links = met.groupBy("task").applyInArrow(counted, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
    groups = placed.select("node", "component_id").join(links, "node").withColumnRenamed("node", "__node")
    known = classes.join(groups, F.col("node") == F.col("__node"), "left").select(
        F.col("x").alias("__x"), F.coalesce("links", "copies").alias("links"), F.coalesce("component_id", "node").alias("component_id")
    )
    found = rows.join(known, F.col("x") == F.col("__x"), "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
