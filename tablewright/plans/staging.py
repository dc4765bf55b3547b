"""Typing, violation flags and the four staging tables.

Every row audit runs on typed rows before any key decision, because a row
that would lose a key conflict must still pass its checks. Violating rows are
set aside (quarantined) and never block the rest of the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import round_money, to_number, truncate_int
from tablewright.operators.dedup import keep_first_per_key
from tablewright.operators.model import dimension_build, subtype_split, surrogate_lookup
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec

EMPLOYEE_COLUMNS = (
    "employee_id", "name", "age", "department_id", "date_of_joining",
    "years_of_experience", "country", "salary", "performance_rating",
)
TYPED_COLUMNS = (
    "load_id", "employee_id", "name", "age", "department", "date_of_joining",
    "years_of_experience", "country", "salary", "performance_rating",
    "total_sales", "support_rating", "violations",
)


def _broken_rules(n: Column) -> Column:
    """The sorted names of the rules that a row's numbers break."""
    age, years, sales = truncate_int(n["age"]), truncate_int(n["years"]), round_money(n["sales"])
    return F.array_sort(F.array_compact(F.array(
        F.when(n["id"].isNull(), F.lit("id_invalid")),
        F.when(n["age"].isNotNull() & (age.isNull() | ~((age > 0) & (age < 100))), F.lit("age_range")),
        F.when(n["years"].isNotNull() & (years.isNull() | (years < 0)), F.lit("experience_range")),
        F.when(n["salary"].isNotNull() & round_money(n["salary"]).isNull(), F.lit("salary_range")),
        F.when((n["category"] == "Sales") & n["sales"].isNotNull() & (sales.isNull() | (sales < 0)), F.lit("sales_range")),
    )))


def typed_rows(clean: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows cast to staging types, with a sorted list of broken rules and the columns ``keep`` besides.

    Integers truncate toward zero and money rounds to cents; a value that
    does not fit becomes NULL. Rules: id_invalid (no typed key), age_range,
    experience_range, salary_range and sales_range (Sales rows only). A NULL
    value breaks no rule other than id_invalid.
    """
    # The rules name each number several times. Taken from an array element, it is parsed once a row,
    # also where Spark moves a filter on the violations below this step.
    numbers = F.struct(
        truncate_int(to_number(spec.key)).alias("id"), "age", F.col("years_of_experience").alias("years"),
        "salary", F.col("total_sales").alias("sales"), F.col(spec.category).alias("category"),
    )
    return clean.withColumns({
        "violations": F.transform(F.array(numbers), _broken_rules)[0],
        "employee_id": truncate_int(to_number(spec.key)),
        "age": truncate_int("age"),
        "years_of_experience": truncate_int("years_of_experience"),
        "performance_rating": truncate_int("performance_rating"),
        "support_rating": truncate_int("support_rating"),
        "salary": round_money("salary"),
        "total_sales": round_money("total_sales"),
    }).select(*keep, *TYPED_COLUMNS)


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("violations") == 0)


def quarantined(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("violations") > 0)


def departments(typed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Department keys 1..k in first-seen order over the accepted rows."""
    return dimension_build(accepted(typed), spec.category, spec.order, "department_id", "department_name")


def winners(typed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, within: tuple[str, ...] = ()) -> DataFrame:
    """The first accepted row per typed key, for each value of the columns ``within``: the first writer wins."""
    return keep_first_per_key(accepted(typed), [*within, spec.key], spec.order)


@dataclass
class StagingTables:
    departments: DataFrame
    employees: DataFrame
    sales_metrics: DataFrame
    support_metrics: DataFrame
    quarantine: DataFrame

    def published(self) -> dict[str, DataFrame]:
        return {
            "departments": self.departments,
            "employees": self.employees,
            "sales_metrics": self.sales_metrics,
            "support_metrics": self.support_metrics,
        }


def employees_table(win: DataFrame, depts: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    looked = surrogate_lookup(win, depts, spec.category, "department_id", "department_name")
    return looked.select(*EMPLOYEE_COLUMNS)


def metric_table(typed_or_winners: DataFrame, value: str, measure: str, spec: FeedSpec, per_table_dedup: bool) -> DataFrame:
    """Route one category's measure into its own (key, measure) table."""
    if per_table_dedup:
        # Only the columns that the table needs are shuffled.
        routed = accepted(typed_or_winners).where(F.col(spec.category) == value).select(spec.order, spec.key, spec.category, measure)
        rows = keep_first_per_key(routed, [spec.key], spec.order)
    else:
        rows = typed_or_winners
    return subtype_split(rows, spec.category, value, spec.key, measure)


def normalize(typed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC, compat: bool = False, win: DataFrame | None = None) -> StagingTables:
    """Split typed rows into the four third-normal-form tables.

    Default: the typed-key decision runs once and the winners are routed to
    the metric tables. Compat: each metric table is routed first and keeps its
    own first row per key, as the original load did. A caller that writes
    several of the tables passes the ``winners`` it has stored as ``win``.
    """
    depts = departments(typed, spec)
    win = winners(typed, spec) if win is None else win
    emps = employees_table(win, depts, spec)
    routes = {}
    for value, table, measure in spec.routes:
        src = typed if compat else win
        routes[table] = metric_table(src, value, measure, spec, per_table_dedup=compat)
    return StagingTables(
        departments=depts,
        employees=emps,
        sales_metrics=routes["sales_metrics"],
        support_metrics=routes["support_metrics"],
        quarantine=quarantined(typed),
    )


def quarantine_rows(typed: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Quarantined rows with their broken rules and their fields as received; ``typed`` has kept these."""
    return quarantined(typed).select(spec.order, "violations", F.col("received").alias("raw"))


def typed_key_collisions(clean: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Typed keys reached from two or more distinct raw key texts."""
    k = truncate_int(to_number(spec.key))
    pairs = clean.select(k.alias("__k"), F.col(spec.key).alias("__raw"), spec.order).where(F.col("__k").isNotNull())
    per_text = pairs.groupBy("__k", "__raw").agg(F.min(spec.order).alias("__first"))
    grouped = per_text.groupBy("__k").agg(
        F.count(F.lit(1)).alias("__texts"),
        F.array_sort(F.collect_list(F.struct("__first", "__raw"))).alias("__ids"),
        F.min("__first").alias("winner_load_id"),
    )
    return grouped.where(F.col("__texts") > 1).select(
        F.col("__k").alias("employee_id"), F.col("__ids.__raw").alias("raw_ids"), "winner_load_id"
    )
