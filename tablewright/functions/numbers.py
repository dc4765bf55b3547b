"""Numeric coercion and typing expressions.

Spark's own string-to-double cast accepts ``5d``, ``0x1p3``, ``NaN`` and
``Infinity``; a plain number here is only an optional sign, digits with an
optional point (or a point and digits) and an optional exponent, with optional
white space around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import as_column
from tablewright.spec import MONEY_TYPE

PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ASCII_EDGE_SPACE = r"^\s+|\s+$"


def to_number(c: str | Column) -> Column:
    """Double value of a plain-number text, else NULL."""
    c = as_column(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.regexp_replace(c, _ASCII_EDGE_SPACE, "").try_cast("double"))


def truncate_int(c: str | Column) -> Column:
    """Truncate a double toward zero into an int; NULL when it does not fit."""
    return as_column(c).try_cast("int")


def round_money(c: str | Column, money_type: str = MONEY_TYPE) -> Column:
    """Round a double to cents, half away from zero, on its shortest decimal
    form (1.005 gives 1.01); NULL when it does not fit the money type."""
    return as_column(c).try_cast(money_type)


def int_overflow(number: str | Column) -> Column:
    """True when a non-NULL number does not fit an int after truncation."""
    number = as_column(number)
    return number.isNotNull() & truncate_int(number).isNull()


def money_overflow(number: str | Column, money_type: str = MONEY_TYPE) -> Column:
    """True when a non-NULL number does not fit the money type after rounding."""
    number = as_column(number)
    return number.isNotNull() & round_money(number, money_type).isNull()
