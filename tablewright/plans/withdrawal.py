"""What the loaded employees would lose if an export file were withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.cleaning import first_row_per_raw_key, mark_feed, repair, validated
from tablewright.plans.staging import EMPLOYEE_COLUMNS, accepted, typed_rows
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec


def _first_two(rows: DataFrame, key: str, order: str, file_col: str) -> DataFrame:
    """The first two rows per key; the second has the first one's file as ``instead_of``. A key has one row per file."""
    by_arrival = Window.partitionBy(key).orderBy(order)
    two = rows.withColumn("__place", F.row_number().over(by_arrival)).where("__place <= 2")
    return two.withColumn("instead_of", F.lag(file_col).over(by_arrival))


def withdrawal_impact(feed: DataFrame, file_col: str = "source_file", spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """(file, employee id, effect) of every employee that a load without the file would lose, gain or change.

    The load isn't repeated for each file. Without a file, a raw id falls back on
    its first row from another file, and an employee on the first accepted row
    among those that are left; two rows per id and per employee therefore answer
    for all files. An employee is gained if the file held an earlier, invalid
    row with the same raw id.
    """
    key, order = spec.key, spec.order
    per_file = first_row_per_raw_key(mark_feed(feed, spec).where(F.col(key).isNotNull()), spec, (file_col,))
    usable = repair(validated(_first_two(per_file, key, order, file_col), spec), spec)
    typed = accepted(typed_rows(usable, spec, keep=(file_col, "instead_of")))
    owned = [F.when(F.col(spec.category) == owner, F.col(measure)).alias(measure) for owner, _, measure in spec.routes]
    facts = [c for c in EMPLOYEE_COLUMNS if c not in (key, "department_id")]
    row = F.struct(order, F.struct(spec.category, *facts, *owned).alias("facts"))
    typed = typed.select(key, file_col, "instead_of", order, row.alias("row"))

    loaded = typed.where("instead_of is null").groupBy(key, file_col).agg(F.min("row").alias("row")).withColumn(order, F.col(f"row.{order}"))
    loaded = _first_two(loaded, key, order, file_col).groupBy(F.col(key).alias("__key")).agg(
        F.min("row").alias("now"), F.max(F.when(F.col("instead_of").isNotNull(), F.col("row"))).alias("next"), F.min_by(file_col, order).alias("__file")
    )
    spare = typed.where("instead_of is not null").select(key, F.col("instead_of").alias(file_col), "row")
    touched = loaded.select(F.col("__key").alias(key), F.col("__file").alias(file_col), F.lit(None).cast(spare.schema["row"].dataType).alias("row"))
    touched = spare.unionByName(touched).groupBy(key, file_col).agg(F.min("row").alias("spare"))
    both = touched.join(loaded, F.col(key) == F.col("__key"), "left")
    left = F.when(F.col(file_col) == F.col("__file"), F.col("next")).otherwise(F.col("now"))
    both = both.withColumn("then", F.least(left, F.col("spare")))
    effect = F.when(F.col("then").isNull(), "lost").when(F.col("now").isNull(), "gained").when(~F.col("now.facts").eqNullSafe(F.col("then.facts")), "changed")
    return both.select(file_col, key, effect.alias("effect")).where("effect is not null")
