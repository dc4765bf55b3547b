"""Reading a folder of CSV files as all-text records in file order.

Quoted fields may hold line breaks. Fields bind by position, each file's
header line is skipped, and text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import mark_missing
from tablewright.operators.numbering import number_rows
from tablewright.sources.csv_lines import split_record
from tablewright.spec import FEED_COLUMNS, MISSING_MARKERS

REJECTED = "__rejected"

READ_OPTIONS = {
    "header": "true", "multiLine": "true", "lineSep": "\n", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def number_csv_records(
    spark: SparkSession, path: str, columns: tuple[str, ...] = FEED_COLUMNS, markers: tuple[str, ...] = MISSING_MARKERS,
    file_col: str | None = None,
) -> DataFrame:
    """(id, source_file, columns, rejected) of every record; ids run 1..n by file, then place in the file.

    ``source_file`` is the file's path, or the value of ``file_col`` where the
    files lie in folders named ``file_col=value``. A record with line breaks
    can't be found from the middle of a file, so each file is read by one task.
    A record with more fields than ``columns`` has its text in ``rejected``,
    which is NULL for all others; such records are numbered after these. Missing
    fields at the end of a record are NULL.
    """
    names = [*columns, REJECTED, *([file_col] if file_col else [])]
    reader = spark.read.schema(", ".join(f"`{c}` string" for c in names)).options(**READ_OPTIONS, columnNameOfCorruptRecord=REJECTED)
    file_path = F.col("_metadata.file_path")
    source = F.col(file_col) if file_col else file_path
    # The reader sets aside the text of records that are too short or too long.
    too_long = F.when(F.size(split_record(REJECTED)) > len(columns), F.col(REJECTED))
    placed = reader.csv(path).select(
        source.alias("source_file"), *[mark_missing(c, markers).alias(c) for c in columns], too_long.alias("rejected"),
        file_path.alias("__path"), F.monotonically_increasing_id().alias("__place"),
    )
    numbered = number_rows(placed, [F.col("rejected").isNotNull(), "source_file", "__path", "__place"], name="id")
    return numbered.select(F.col("id").cast("bigint").alias("id"), "source_file", *columns, "rejected")


def read_csv_folder(
    spark: SparkSession, path: str, columns: tuple[str, ...] = FEED_COLUMNS, markers: tuple[str, ...] = MISSING_MARKERS,
    file_col: str | None = None,
) -> DataFrame:
    """(id, source_file, columns) of every record that isn't too long, as ``number_csv_records`` has them."""
    return number_csv_records(spark, path, columns, markers, file_col).where("rejected is null").drop("rejected")
