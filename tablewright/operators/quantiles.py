"""Exact, linearly interpolated quantiles that scale with the data.

Spark's ``percentile`` keeps every value of a group in one task's memory. Here
values are numbered in sorted order with ``number_rows`` (a distributed range
sort), and only the two order statistics around each requested rank are
picked out, so no task ever holds a whole group.

Interpolation matches Spark's ``percentile``: for n values and probability p,
position h = p * (n - 1); the result is ``(ceil(h) - h) * x[floor(h)] +
(h - floor(h)) * x[ceil(h)]`` on the 0-based sorted values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.numbering import number_rows


def _on(left: DataFrame, right: DataFrame, cols: Sequence[str], extra=()) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols] + list(extra)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_by: Sequence[str] = (),
    tiebreak: str | None = None,
) -> DataFrame:
    """One row per group with a column per entry of ``probs`` (name -> p).

    NULL values are skipped. ``tiebreak`` (a unique column) makes the sort
    order total, which keeps the range partitions balanced when many rows
    share one value.
    """
    group_by = list(group_by)
    cols = group_by + [value] + ([tiebreak] if tiebreak else [])
    vals = df.where(F.col(value).isNotNull()).select(*cols)
    order = [value] + ([tiebreak] if tiebreak else [])
    numbered = number_rows(vals, order, partition_by=group_by, name="__pos")

    sizes = numbered.groupBy(*group_by).agg(F.count(F.lit(1)).alias("__n"))
    wanted = F.array(*[F.struct(F.lit(k).alias("q"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    targets = sizes.select(*group_by, "__n", F.inline(wanted)).select(
        *group_by,
        "q",
        (F.col("p") * (F.col("__n") - 1)).alias("h"),
    ).select(
        *group_by,
        "q",
        "h",
        (F.floor("h") + 1).alias("lo"),
        (F.ceil("h") + 1).alias("hi"),
    )
    needed = targets.select(*group_by, F.explode(F.array("lo", "hi")).alias("__pos")).distinct()
    picked = numbered.join(needed, _on(numbered, needed, group_by, [numbered["__pos"] == needed["__pos"]]), "left_semi")
    picked = picked.select(*group_by, "__pos", F.col(value).cast("double").alias("__v"))

    lo = picked.select(*[F.col(g).alias(f"__l_{g}") for g in group_by], F.col("__pos").alias("__lpos"), F.col("__v").alias("__lv"))
    hi = picked.select(*[F.col(g).alias(f"__h_{g}") for g in group_by], F.col("__pos").alias("__hpos"), F.col("__v").alias("__hv"))
    t = targets.join(lo, [targets[g].eqNullSafe(lo[f"__l_{g}"]) for g in group_by] + [targets["lo"] == lo["__lpos"]])
    t = t.join(hi, [t[g].eqNullSafe(hi[f"__h_{g}"]) for g in group_by] + [t["hi"] == hi["__hpos"]])
    interp = F.when(
        F.col("lo") == F.col("hi"), F.col("__lv")
    ).otherwise((F.col("hi") - 1 - F.col("h")) * F.col("__lv") + (F.col("h") - (F.col("lo") - 1)) * F.col("__hv"))
    per_q = t.select(*group_by, "q", interp.alias("__qv"))
    return per_q.groupBy(*group_by).agg(
        *[F.max(F.when(F.col("q") == k, F.col("__qv"))).alias(k) for k in probs]
    )


def summary_stats(
    df: DataFrame,
    value: str,
    group_by: Sequence[str] = (),
    tiebreak: str | None = None,
    probs: dict[str, float] | None = None,
) -> DataFrame:
    """count, mean, sample std (NULL below two values), min, quartiles, max of
    the non-NULL values, per group."""
    probs = probs or {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    group_by = list(group_by)
    v = F.col(value).cast("double")
    moments = df.groupBy(*group_by).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quart = exact_quantiles(df, value, probs, group_by, tiebreak)
    if group_by:
        out = moments.join(quart, [moments[g].eqNullSafe(quart[g]) for g in group_by], "left")
        out = out.select(*[moments[g] for g in group_by], *[moments[c] for c in ("count", "mean", "std", "min")],
                         *[quart[k] for k in probs], moments["max"])
    else:
        # Both sides are single-row global aggregates; join them on a constant.
        one = F.lit(1).alias("__one")
        out = moments.select("*", one).join(quart.select("*", one), "__one", "left")
        out = out.select("count", "mean", "std", "min", *probs.keys(), "max")
    return out
