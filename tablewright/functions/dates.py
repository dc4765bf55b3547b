"""Mixed-format date parsing as one built-in expression."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import as_column, strip_space
from tablewright.spec import DATE_FORMATS

# A trailing time of day: a T or a space, then h:mm and anything after it.
TIME_SUFFIX = r"[T ]\d{1,2}:\d{2}.*$"

# Pattern letters and the text each may read: four-digit year, one- or
# two-digit month and day, fixed-width month and day, month names.
_FIELD_TEXT = {
    "yyyy": r"\d{4}",
    "MMMM": r"[A-Za-z]+",
    "MMM": r"[A-Za-z]+",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
}
_FIELD = re.compile("|".join(sorted(_FIELD_TEXT, key=len, reverse=True)))


def shape_of(pattern: str) -> str:
    """A regular expression for the texts ``pattern`` can read; anything else
    in the pattern is a literal."""
    out, pos = [], 0
    for m in _FIELD.finditer(pattern):
        out.append(re.escape(pattern[pos:m.start()]))
        out.append(_FIELD_TEXT[m.group()])
        pos = m.end()
    out.append(re.escape(pattern[pos:]))
    return "^" + "".join(out) + "$"


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First pattern of ``formats`` that reads a real calendar date, else NULL.

    The text is stripped and loses a trailing time part first. Spark parses
    strictly, so impossible dates such as 2019-02-30 fall through to NULL.
    Each pattern is tried only on text of its shape: a failed parse is far
    dearer than a regular-expression test, and most texts fit one shape.
    """
    text = F.regexp_replace(strip_space(as_column(c)), TIME_SUFFIX, "")
    return F.coalesce(*[F.when(text.rlike(shape_of(f)), F.try_to_date(text, f)) for f in formats])
