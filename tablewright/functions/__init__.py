"""Column expressions used by the cleaning operators. All are built-in Spark
expressions, so they stay inside the JVM and whole-stage code generation."""

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import round_money, to_number, truncate_int
from tablewright.functions.text import as_column, mark_missing, strip_space, title_case

__all__ = [
    "as_column",
    "mark_missing",
    "parse_date",
    "round_money",
    "strip_space",
    "title_case",
    "to_number",
    "truncate_int",
]
