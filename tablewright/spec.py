"""The employee feed specification: column lists, markers, rules and formats.

Operators never hard-code an employee column; they receive the lists below
(or a caller's own) as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eleven data fields of the employee feed, in file order.
FEED_COLUMNS: tuple[str, ...] = (
    "employee_id",
    "name",
    "age",
    "department",
    "date_of_joining",
    "years_of_experience",
    "country",
    "salary",
    "performance_rating",
    "total_sales",
    "support_rating",
)

# Feed fields that hold numbers as text.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "employee_id",
    "age",
    "years_of_experience",
    "salary",
    "performance_rating",
    "total_sales",
    "support_rating",
)

# Numeric fields typed as 32-bit integers after truncation toward zero.
INT_COLUMNS: tuple[str, ...] = (
    "employee_id",
    "age",
    "years_of_experience",
    "performance_rating",
    "support_rating",
)

# Numeric fields typed as money, decimal(12,2).
MONEY_COLUMNS: tuple[str, ...] = ("salary", "total_sales")

MONEY_TYPE = "decimal(12,2)"

# Cell texts that mean "missing": the empty string plus the default
# missing-value markers of common CSV readers. Matching is exact.
MISSING_MARKERS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The only valid department names, compared exactly.
VALID_DEPARTMENTS: tuple[str, ...] = ("Sales", "Support", "Marketing")

# Joining-date patterns, tried in this order; the first that reads a real
# calendar date wins. Month names ignore case; years have four digits.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyyMMdd",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
)

# Text written in place of a missing field by the as-coded (compat) load.
COMPAT_MISSING_TEXT = "NaN"


@dataclass(frozen=True)
class FeedSpec:
    """Everything the load needs to know about one raw feed.

    ``order`` is the arrival-order column; every keep-first decision uses it.
    """

    columns: tuple[str, ...] = FEED_COLUMNS
    order: str = "load_id"
    key: str = "employee_id"
    required: tuple[str, ...] = ("employee_id", "name", "department")
    category: str = "department"
    allowed: tuple[str, ...] = VALID_DEPARTMENTS
    markers: tuple[str, ...] = MISSING_MARKERS
    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    ints: tuple[str, ...] = INT_COLUMNS
    money: tuple[str, ...] = MONEY_COLUMNS
    date_column: str = "date_of_joining"
    date_formats: tuple[str, ...] = DATE_FORMATS
    text_columns: tuple[str, ...] = ("country",)
    # Ratings outside [lo, hi] become NULL (bounds included).
    ranges: dict = field(
        default_factory=lambda: {"performance_rating": (1, 5), "support_rating": (1, 5)}
    )
    # (column, bound, strict): strict nulls values <= bound, else values < bound.
    lower_bounds: tuple = (("age", 0, True), ("salary", 0, False))
    # Subtype routes: category value -> (table, measure column).
    routes: tuple = (("Sales", "sales_metrics", "total_sales"), ("Support", "support_metrics", "support_rating"))


EMPLOYEE_SPEC = FeedSpec()
