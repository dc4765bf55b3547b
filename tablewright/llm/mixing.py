"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the words its source has sent up to it, over the
source's target; sorted by that time, every prefix of the mixture holds the
sources in proportion to their targets. The mixture ends where its words reach
the budget. A source that is given more than it has starts over.

Running sums are cut into slices of the shuffled order or of time. The sums of
whole slices are added up first, so no task holds more than one slice, however
large its source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.rows import row_key
from tablewright.operators.numbering import number_rows
from tablewright.sources.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SLICE_ROWS = 10_000
SEED = 7


def _running_total(df: DataFrame, groups: Sequence[str], slice_col: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and with each row, in ``slice_col`` and then ``order``, within ``groups``."""
    earlier = Window.partitionBy(*groups).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = df.groupBy(*groups, slice_col).agg(F.sum(value).alias("__sum"))
    before = whole.select(
        *[F.col(c).alias(f"__{c}") for c in (*groups, slice_col)], F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before")
    )
    here = Window.partitionBy(*groups, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*groups, slice_col)]
    summed = df.withColumn("__here", F.sum(value).over(here)).join(before, same)
    return summed.select(*df.columns, (F.col("__before") + F.col("__here")).alias(name))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for each row of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes by them. No target exceeds ``most_repeats`` times
    its source's size; what is left over is shared among the others again.
    """
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()], name="rank")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", turn.alias("weight"), (most_repeats * F.col("source_size")).alias("most")).checkpoint()
    total, level, full = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= F.col("most")
        n, taken, rest = ranked.agg(
            F.count_if(over), F.sum(F.when(over, F.col("most")).otherwise(0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == full or not rest:
            break
        full, level = n, (total - taken) / rest
    target = F.least(F.col("weight") * F.lit(float(level)), F.col("most").cast("double"))
    return ranked.select("source", "source_size", target.alias("target"))


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(id, row, size, source, source_size, target, times, finish) for every document.

    ``times`` is how often the mixture takes it, ``finish`` its first virtual
    finish time, ``row`` a key made of id, text and source. Texts that are null or
    hold no word have size 0 and are never taken. A null source is a source of
    its own. The same rows give the same plan again. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col, source_col).alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ).checkpoint()
    slices = max(1, rows.count() // SLICE_ROWS)
    shares = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    shuffled = F.xxhash64("row", F.lit(seed)).alias("turn")
    queued = rows.select("*", shuffled).withColumn("slice", F.pmod(F.shiftright("turn", 20), F.lit(slices)))
    sent = _running_total(queued, ["source"], "slice", ["turn"], "size", "sent")
    shares = shares.withColumnRenamed("source", "__source")
    sent = sent.join(shares, F.col("source").eqNullSafe(F.col("__source"))).drop("__source", "slice").checkpoint()

    copies = F.explode(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda i: (i * F.col("source_size") + F.col("sent")) / F.col("target")))
    sending = sent.where("size > 0").select("size", "turn", copies.alias("time"))
    timed = sending.withColumn("moment", F.floor(F.col("time") * slices))
    budget = rows.agg(F.sum("size")).first()[0] or 0
    queue = _running_total(timed, [], "moment", ["time", "turn"], "size", "total")
    last = queue.where(F.col("total") <= budget).agg(F.max("time")).first()[0] or 0.0
    times = F.when(F.col("size") > 0, sum(
        (((i * F.col("source_size") + F.col("sent")) / F.col("target")) <= F.lit(last)).cast("int") for i in range(most_repeats)
    )).otherwise(0)
    finish = F.when(F.col("size") > 0, F.col("sent") / F.col("target"))
    return sent.select("id", "row", "size", "source", "source_size", "target", times.alias("times"), finish.alias("finish"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mixture itself: the rows of ``docs`` that it takes, as often as it takes them."""
    plan = mixing_plan(docs, weights, most_repeats, seed, id_col, text_col, source_col)
    taken = plan.where("times > 0").groupBy("row").agg(F.sum("times").cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col, source_col).alias("row"))
    once = rows.join(taken, "row").dropDuplicates(["row"])
    return once.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")
