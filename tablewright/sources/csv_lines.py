"""Parsing raw CSV lines into positional all-text records, inside the JVM.

A record is split on commas outside double quotes. A field that is wholly
quoted loses its quotes, and doubled quotes inside it become one. Text is kept
exactly otherwise: no trimming, and a trailing carriage return stays. Fields
bind to the target columns by position; header text is never consulted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import as_column, mark_missing
from tablewright.spec import FEED_COLUMNS

# A comma and the field after it: quoted, with doubled quotes and whatever
# follows the closing quote, or plain. No part is ever tried twice, so a line
# takes time in proportion to its length.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble its quotes.

    White space after the closing quote, such as a carriage return, stays.
    """
    core = F.regexp_replace(field, r"\s+$", "")
    inner = F.replace(F.substring(core, 2, F.length(core) - 2), F.lit('""'), F.lit('"'))
    quoted = core.startswith('"') & core.endswith('"') & (F.length(core) >= 2)
    return F.when(quoted, F.concat(inner, F.substring(field, F.length(core) + 1, F.length(field)))).otherwise(field)


def split_record(line: str | Column) -> Column:
    """The record's fields as an array of text, quotes honoured."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), as_column(line)), F.lit(FIELD), F.lit(1))
    return F.transform(fields, unquote)


def data_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Lines that carry records: not line 1 of a file (the header) and not blank.

    A blank line is empty, or holds only white space and carriage returns.
    """
    return lines.where((F.col(line_no) != 1) & ~F.col(line).rlike(r"^\s*$"))


def positional_records(
    lines: DataFrame,
    columns: tuple[str, ...] = FEED_COLUMNS,
    line: str = "line",
    keep: tuple[str, ...] = ("line_id",),
    markers: tuple[str, ...] | None = ("",),
) -> DataFrame:
    """Bind each line's fields to ``columns`` by position.

    Short records are padded with NULL and extra fields are cut; ``field_count``
    tells how many fields the line had. Fields equal to one of ``markers``
    become NULL (by default only the empty field).
    """
    fields = split_record(line)
    parsed = lines.select(*keep, fields.alias("__fields"))
    out = [F.col(k) for k in keep]
    for i, name in enumerate(columns):
        value = F.get(F.col("__fields"), i)
        out.append((mark_missing(value, markers) if markers else value).alias(name))
    out.append(F.size("__fields").alias("field_count"))
    return parsed.select(*out)


def csv_positional_scan(lines: DataFrame, columns: tuple[str, ...] = FEED_COLUMNS) -> DataFrame:
    """All-text records of the data lines, with ``corrupt`` for a wrong field count."""
    recs = positional_records(data_lines(lines), columns)
    return recs.select(
        "line_id", *columns, (F.col("field_count") != len(columns)).alias("corrupt")
    )


def malformed_lines(lines: DataFrame, width: int = len(FEED_COLUMNS)) -> DataFrame:
    """Data lines whose field count is not ``width``, flagged short or long."""
    counted = data_lines(lines).select(
        "line_id", "file_name", "line_no", F.size(split_record("line")).alias("field_count")
    )
    return counted.where(F.col("field_count") != width).select(
        "line_id",
        "file_name",
        "line_no",
        F.col("field_count").cast("int").alias("field_count"),
        F.when(F.col("field_count") < width, "short").otherwise("long").alias("problem"),
    )
