"""The history of every employee: all their states, where the load keeps only the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.history import state_periods
from tablewright.plans.cleaning import feed_fields, mark_feed, repair, validated
from tablewright.plans.staging import accepted, typed_rows
from tablewright.sources.workspace import checkpoint_root
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec

STATE_COLUMNS = (
    "name", "age", "department", "date_of_joining", "years_of_experience", "country", "salary",
    "performance_rating", "total_sales", "support_rating",
)


def employee_history(feed: DataFrame, time_col: str = "submitted_at", spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """One row per employee and period without a change, numbered by ``version``.

    Rows are checked, repaired and typed as in the load, but none is dropped for
    repeating another row or key. They are ordered by ``time_col``, then by
    arrival. A measure counts only for the department that owns it.
    """
    keep = (time_col,)
    rows = accepted(typed_rows(repair(validated(feed_fields(mark_feed(feed, spec), spec, keep), spec), spec), spec, keep))
    owned = {measure: F.when(F.col(spec.category) == owner, F.col(measure)) for owner, _, measure in spec.routes}
    return state_periods(rows.withColumns(owned), spec.key, [time_col, spec.order], STATE_COLUMNS)


def monthly_workforce(history: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """(month, department, employees, joined, moved_in, moved_out, payroll) for every month and department of ``history``.

    What counts is each employee's state at the end of the month. Only the
    months in which an employee changes are looked at: each adds to and takes
    from its departments, and running totals over the months give the state.
    The history is read once.
    """
    checkpoint_root(history.sparkSession)
    month = F.trunc("valid_from", "month")
    # A version that still holds when its month ends; an employee has at most one a month.
    at_end = F.col("valid_to").isNull() | ~month.eqNullSafe(F.trunc("valid_to", "month"))
    states = history.where(at_end).select(spec.key, "version", month.alias("month"), F.struct(spec.category, "salary").alias("now"))
    changes = states.withColumn("was", F.lag("now").over(Window.partitionBy(spec.key).orderBy("version")))
    pay = lambda s: F.coalesce(F.col(f"{s}.salary"), F.lit(0)).cast("decimal(22,2)")
    moved = F.col("was").isNotNull() & (F.col(f"was.{spec.category}") != F.col(f"now.{spec.category}"))
    new = F.col("was").isNull()
    one = lambda c: c.cast("bigint")
    steps = changes.select("month", F.inline(F.array(
        F.struct(F.col(f"now.{spec.category}").alias("department"), F.lit(1).alias("change"), pay("now").alias("pay"), one(new).alias("joined"), one(moved).alias("moved_in"), F.lit(0).cast("bigint").alias("moved_out")),
        F.struct(F.col(f"was.{spec.category}").alias("department"), F.lit(-1).alias("change"), (-pay("was")).cast("decimal(22,2)").alias("pay"), F.lit(0).cast("bigint").alias("joined"), F.lit(0).cast("bigint").alias("moved_in"), one(moved).alias("moved_out")),
    ))).where("department is not null")
    sums = steps.groupBy("month", "department").agg(*[F.sum(c).alias(c) for c in ("change", "pay", "joined", "moved_in", "moved_out")])
    sums = sums.checkpoint()  # one row for each month and department
    months = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    months = months.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    every = months.select("month", F.explode(F.array(*map(F.lit, spec.allowed))).alias("department"))
    so_far = Window.partitionBy("department").orderBy("month")  # one row a month
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(sums, ["month", "department"], "left").select(
        "month", "department", total("change").cast("bigint").alias("employees"), count("joined"), count("moved_in"), count("moved_out"),
        total("pay").cast("decimal(22,2)").alias("payroll"),
    )
