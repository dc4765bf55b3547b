"""CSV export of tables: header, ISO dates, empty NULLs, doubled-quote
escaping, no trimming, globally sorted by a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of parts, in the order its rows have."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_sorted_csv(df: DataFrame, path: str, keys: Sequence[str], figures: dict[str, Column] | None = None) -> dict:
    """Write ``df`` sorted by ``keys`` as a folder of parts in key order: a
    range-partitioned sort, written in parallel. Reading the parts in name
    order gives the rows in key order.

    Returns ``figures``, aggregates by name, of the rows written. They are
    observed above the sort, which reads the rows below it twice."""
    ordered = df.orderBy(*keys)
    if not figures:
        write_csv(ordered, path)
        return {}
    seen = Observation("sorted_csv")
    write_csv(ordered.observe(seen, *[c.alias(name) for name, c in figures.items()]), path)
    return seen.get


def integers_with_nulls_as_double(df: DataFrame, null_columns: Sequence[str] | None = None) -> DataFrame:
    """Integer columns holding a NULL printed as doubles (``3.0``), as a
    dataframe-library export would. ``null_columns`` are the columns that hold
    one; where that is not known, one pass finds them."""
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegerType, LongType, ShortType))]
    if not ints:
        return df
    if null_columns is None:
        flags = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in ints]).first()
        null_columns = [c for c in ints if flags[c] == 1]
    widen = [c for c in ints if c in null_columns]
    return df.withColumns({c: F.col(c).cast("double") for c in widen})


def read_csv_back(spark, path: str, schema) -> DataFrame:
    """Read an export back: an empty field is NULL, a quoted empty field is
    empty text."""
    # The reader turns any field equal to nullValue into NULL, a quoted empty
    # field included. Unquoted empty fields take nullValue's text and quoted
    # empty ones emptyValue's, so a text no export holds keeps the two apart.
    options = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}
    return spark.read.schema(schema).options(**options).csv(path)
