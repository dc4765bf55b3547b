"""A factorisation machine that scores the quality of a text.

Features are the text's words, hashed to a fixed number of buckets, and a few
statistics of its structure. Beyond a weight per feature, each has a short
factor vector, and every pair of features adds the product of their factors.
The sum over all pairs equals half of (square of the sum - sum of the squares),
so a score takes time linear in the features.

The model is fitted on a bounded sample of labelled documents; scoring covers
every row.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
FACTORS = 6
#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 6000
STEPS, RATE, SHRINK = 200, 0.05, 1e-4
CACHED_WORDS = 500_000
COUNTED = [re.compile(x) for x in (r"[A-Z]", r"[0-9]", r"[#*$%&|<>]", r"!", r"[.,;:?]")]
N_FEATURES = BUCKETS + 8 + len(COUNTED)

_buckets: dict[bytes, int] = {}


def _word_buckets(words: list[bytes]) -> np.ndarray:
    new = set(words).difference(_buckets)
    if len(_buckets) + len(new) > CACHED_WORDS:
        _buckets.clear()
        new = set(words)
    _buckets.update((w, zlib.crc32(w) % BUCKETS) for w in new)
    return np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))


def features(text: str | None, n_chars: int | None = None) -> np.ndarray:
    """The feature row of a whole text: word buckets scaled to length one, then statistics between 0 and about 1.

    ``n_chars`` is the length that the table states, if it does; a text whose
    real length differs was cut or changed.
    """
    text = text or ""
    raw = text.encode()
    words = raw.lower().split()
    row = np.zeros(N_FEATURES, np.float32)
    n, size = max(1, len(words)), max(1, len(text))
    if words:
        at = _word_buckets(words)
        row[:BUCKETS] = np.sqrt(np.bincount(at, minlength=BUCKETS))
        row[:BUCKETS] /= np.linalg.norm(row[:BUCKETS])
        lines = [x for x in text.split("\n") if x.strip()]
        row[BUCKETS : BUCKETS + 7] = (
            np.count_nonzero(at[1:] == at[:-1]) / n, len(set(words)) / n, min(2.0, (size / n) / 10), np.log1p(n) / 10,
            1 - len(set(lines)) / max(1, len(lines)), min(1.0, len(lines) / n), len(raw) / size - 1,
        )
    row[BUCKETS + 7] = 0 if n_chars is None else min(1.0, abs(n_chars - len(text)) / size)
    ascii_text = raw.decode("ascii", "ignore")
    row[BUCKETS + 8 :] = [min(1.0, 3 * (len(ascii_text) - len(p.sub("", ascii_text))) / size) for p in COUNTED]
    return row


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = (np.square(x @ self.factors) - np.square(x) @ np.square(self.factors)).sum(1) / 2
        return self.bias + x @ self.weights + pairs

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x).astype(float), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, factors: int = FACTORS, steps: int = STEPS, seed: int = 1) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; without examples of both classes every score is 0.5."""
    start = np.random.default_rng(seed).normal(0, 0.05, (x.shape[1], factors)).astype(np.float32)
    model = FactorisationMachine(0.0, np.zeros(x.shape[1], np.float32), start)
    if len(np.unique(y)) < 2:
        model.factors = np.zeros_like(start)
        return model
    squares = np.square(x)
    squares, y = np.square(x), y.astype(np.float32)
    values = [np.zeros(1, np.float32), model.weights, model.factors]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        sums = x @ np.column_stack([model.weights, model.factors])
        logits = values[0] + sums[:, 0] + (np.square(sums[:, 1:]).sum(1) - squares @ np.square(model.factors).sum(1)) / 2
        off = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
        sums[:, 0] = 1
        slopes = x.T @ (off[:, None] * sums)
        slopes = [
            np.array([off.sum()]), slopes[:, 0] + SHRINK * model.weights,
            slopes[:, 1:] - model.factors * (squares.T @ off)[:, None] + SHRINK * model.factors,
        ]
        for v, g, a, b in zip(values, slopes, first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            v -= RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    model.bias = float(values[0][0])
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars"
) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has (id, quality). Ids with contradicting labels are left out;
    of repeated documents all rows count.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
        F.min("quality").alias("y"), F.max("quality").alias("other")
    )
    # As many rows as the sample has at most.
    chosen = F.broadcast(marked.where("y = other").orderBy(F.xxhash64("__id"), "__id").limit(sample).select("__id", "y"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), n.as_py()).tobytes() for t, n in zip(batch.column(0), batch.column(1), strict=True)]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(2)], ["x", "y"])

    texts = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).cast("string").alias("text"), F.col(size_col).cast("bigint").alias("size"))
    joined = texts.join(chosen, F.col("__doc") == F.col("__id")).select("text", "size", F.col("y").cast("int"))
    rows = joined.mapInArrow(measured, "x binary, y int").limit(2 * sample).toArrow()
    if not rows.num_rows:
        return fit(np.zeros((0, N_FEATURES), np.float32), np.zeros(0))
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    y = rows["y"].to_numpy()
    order = np.lexsort((x[:, BUCKETS + 3], x @ np.arange(N_FEATURES, dtype=np.float32), y))  # whatever order the rows came in
    return fit(x[order], y[order])


def score_quality(
    docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars"
) -> DataFrame:
    """(id, score) of every row: the chance that the text is good. Null texts are scored like empty ones."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = np.stack([features(t.as_py(), n.as_py()) for t, n in zip(part.column(1), part.column(2), strict=True)])
                yield pa.record_batch([part.column(0), pa.array(model.scores(rows))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"), F.col(size_col).cast("bigint"))
    return rows.mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col)
