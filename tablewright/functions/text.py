"""Text cleaning expressions: missing markers, white space and casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.spec import MISSING_MARKERS

# Leading or trailing Unicode white space: spaces, tabs, newlines, carriage
# returns, no-break spaces. Spark's trim() removes only ASCII spaces.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Zero-width point between a non-letter and the letter after it: where a
# title-cased word starts. Spark's initcap() only starts words after spaces.
WORD_START = r"(?<=\P{L})(?=\p{L})"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mark_missing(c: str | Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """NULL when the text is NULL or exactly one of ``markers``; else the text."""
    c = as_column(c)
    return F.when(~c.isin(list(markers)), c)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    return F.regexp_replace(as_column(c), EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True for text made only of white space (or empty)."""
    return strip_space(c) == ""


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that follows a non-letter or starts the text,
    lower-case every other letter; non-letters are kept. Idempotent."""
    pieces = F.split(as_column(c), WORD_START)
    return F.array_join(F.transform(pieces, F.initcap), "")


def text_format(c: str | Column) -> Column:
    """How a text is written: each digit becomes 9 and each run of letters one a; the rest stays."""
    return F.regexp_replace(F.regexp_replace(as_column(c), r"\p{L}+", "a"), "[0-9]", "9")
