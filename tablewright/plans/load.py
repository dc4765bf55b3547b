"""The full load and its parts: raw load from CSV lines, the quality report,
staging refresh, CSV exports and incremental inserts into a published table."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.audit import union_all
from tablewright.operators.dedup import insert_new_keys
from tablewright.operators.model import denormalize
from tablewright.operators.numbering import number_rows
from tablewright.plans.cleaning import clean_records
from tablewright.plans.layers import current_table, replace_table
from tablewright.plans.publish import complete_versions, manifest_of, publish_version, read_published
from tablewright.plans.staging import EMPLOYEE_COLUMNS, normalize, quarantine_rows, quarantined, typed_rows, winners
from tablewright.sources.csv_files import number_csv_records
from tablewright.sources.csv_lines import data_lines, positional_records
from tablewright.sources.workspace import checkpoint_root
from tablewright.sources.csv_sink import integers_with_nulls_as_double, write_csv, write_sorted_csv
from tablewright.spec import EMPLOYEE_SPEC, FeedSpec

log = logging.getLogger(__name__)

WIDE_COLUMNS = (
    "employee_id", "name", "age", "department", "date_of_joining", "years_of_experience",
    "country", "salary", "performance_rating", "total_sales", "support_rating",
)


# The folders of a table that takes inserts: about this many rows each at first, within these numbers of folders.
BUCKET = "key_bucket"
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS, MOST_BUCKETS = 16, 10_000


class ConstraintViolation(ValueError):
    """A row breaks a constraint of the staging tables."""


def number_lines(records: DataFrame) -> DataFrame:
    """Dense id 1..n in arrival order: file name (byte order), then line number."""
    return number_rows(records, ["file_name", "line_no", "line_id"], name="id")


def raw_feed_load(spark: SparkSession, lines: DataFrame, root: str, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Parse CSV lines and make them the raw table of the layers under ``root``; return it.

    The table's manifest reports rows loaded and over-long records rejected.
    """
    records = positional_records(data_lines(lines), spec.columns, keep=("line_id", "file_name", "line_no"), markers=spec.markers)
    # Over-long records are numbered last and counted from the numbered rows, so that lines are parsed once.
    too_long = F.col("field_count") > len(spec.columns)
    numbered = number_rows(records, [too_long, "file_name", "line_no", "line_id"], name="id")
    long_lines = numbered.where(too_long).count()
    kept = numbered.where(~too_long).select(F.col("id").cast("bigint").alias("id"), *spec.columns)
    replace_table(spark, root, "sources", "raw_data", kept, extra={"rejected_long": long_lines})
    log.info("raw load: rejected %s over-long records", long_lines)
    return current_table(spark, root, "sources", "raw_data")


def csv_folder_load(
    spark: SparkSession, path: str, root: str, spec: FeedSpec = EMPLOYEE_SPEC, file_col: str | None = None
) -> DataFrame:
    """Make the records of a folder of CSV files the raw table of the layers under ``root``; return it.

    The table's manifest reports rows loaded and over-long records rejected.
    """
    records = number_csv_records(spark, path, spec.columns, spec.markers, file_col)
    rejected = records.where("rejected is not null").count()
    replace_table(spark, root, "sources", "raw_data", records.where("rejected is null").drop("rejected"), extra={"rejected_long": rejected})
    log.info("raw load: rejected %s over-long records", rejected)
    return current_table(spark, root, "sources", "raw_data")


def staging_refresh(
    spark: SparkSession, raw: DataFrame, staging_root: str, spec: FeedSpec = EMPLOYEE_SPEC, compat: bool = False,
    on_violation: str = "quarantine",
) -> str:
    """Build the four staging tables from the raw table and publish them,
    with the quarantined rows, as one version. Returns the version path.

    With ``on_violation="fail"`` a row that breaks a constraint stops the load
    before anything is published."""
    if on_violation not in ("quarantine", "fail"):
        raise ValueError(f"on_violation is quarantine or fail, not {on_violation}")
    # Every staging table and the quarantine derive from the typed rows; they
    # are computed once and frozen in the shared checkpoint folder, so the
    # dedup shuffle is not repeated per table and a lost executor does not
    # force the cleaning chain to rerun.
    checkpoint_root(spark)
    typed = typed_rows(clean_records(raw, spec, compat=compat), spec, keep=("received",))
    # Only quarantined rows are published as received.
    typed = typed.withColumn("received", F.when(F.size("violations") > 0, F.col("received"))).checkpoint(eager=True)
    if on_violation == "fail" and (first := quarantined(typed).agg(F.min(spec.order)).first()[0]) is not None:
        raise ConstraintViolation(f"row {first} breaks a staging constraint; nothing was published")
    rows = typed.drop("received")
    # Employees and both metric tables hold the same winners, which are found once;
    # in compat mode only the employees do.
    win = None if compat else winners(rows, spec).checkpoint()
    tables = normalize(rows, spec, compat=compat, win=win)
    out = dict(tables.published())
    out["quarantine"] = quarantine_rows(typed, spec)
    return publish_version(spark, staging_root, out, note_nulls=compat)


def refresh_counts(spark: SparkSession, version: str) -> DataFrame:
    """(table_name, row_count) of the four published staging tables."""
    return manifest_of(spark, version).where(F.col("table_name") != "quarantine").select(
        "table_name", F.col("row_count").cast("bigint")
    )


def wide_rows(employees: DataFrame, departments: DataFrame, sales: DataFrame, support: DataFrame) -> DataFrame:
    """Employees joined to their department name and both measures."""
    return denormalize(
        employees, departments, [(sales, "total_sales"), (support, "support_rating")],
        columns=WIDE_COLUMNS,
    ).withColumn("employee_id", F.col("employee_id").cast("int"))


def final_dataset(employees: DataFrame, departments: DataFrame, sales: DataFrame, support: DataFrame) -> DataFrame:
    """The wide employee dataset with a position 1..n by employee id, its rows in that order.

    Rows of one id are ordered by their measures and then their other fields, so
    that an id with very many rows is spread over several slices.
    """
    order = ["employee_id", "total_sales", "support_rating", *[c for c in WIDE_COLUMNS if c not in ("employee_id", "total_sales", "support_rating")]]
    return number_rows(wide_rows(employees, departments, sales, support), order, name="position")


def export_final_dataset(numbered: DataFrame, path: str, compat: bool = False) -> int:
    """Write the rows of ``final_dataset`` as CSV in the order they have; return their count."""
    out = numbered.select(*WIDE_COLUMNS)
    if compat:
        out = integers_with_nulls_as_double(out)
    seen = Observation("exported")
    write_csv(out.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    rows = int(seen.get["rows"])
    log.info("exported %d rows to %s", rows, path)
    return rows


def export_tables(
    tables: dict[str, DataFrame], keys: dict[str, str], export_root: str, compat: bool = False,
    null_columns: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write each table as a CSV sorted by its key; return per-table
    (table_name, row_count, min_key, max_key), taken while it is written.

    In compat mode a table's ``null_columns``, where given, save a pass over it."""
    spark = next(iter(tables.values())).sparkSession
    reports = []
    for name, df in tables.items():
        key = keys[name]
        out = integers_with_nulls_as_double(df, (null_columns or {}).get(name)) if compat else df
        seen = write_sorted_csv(out, f"{export_root.rstrip('/')}/{name}", [key], {
            "row_count": F.count(F.lit(1)),
            "min_key": F.min(key).cast("bigint"),
            "max_key": F.max(key).cast("bigint"),
        })
        reports.append(spark.createDataFrame(
            [(name, seen["row_count"], seen["min_key"], seen["max_key"])],
            "table_name string, row_count bigint, min_key bigint, max_key bigint",
        ))
    return union_all(reports)


STAGING_KEYS = {
    "departments": "department_id",
    "employees": "employee_id",
    "sales_metrics": "employee_id",
    "support_metrics": "employee_id",
}


def employee_elt(spark: SparkSession, feed: DataFrame, dest: str, spec: FeedSpec = EMPLOYEE_SPEC, compat: bool = False) -> DataFrame:
    """Raw feed to final dataset: load the raw table, profile it, publish the
    staging tables all or none with quarantine, export every table and the
    wide dataset as CSV. Returns the wide dataset with positions."""
    from tablewright.plans.report import quality_report

    dest = dest.rstrip("/")
    raw_version = publish_version(spark, f"{dest}/raw", {"hr_feed": feed})
    raw = read_published(spark, f"{dest}/raw", "hr_feed", raw_version)
    quality_report(raw, spec).write.mode("errorifexists").parquet(f"{raw_version}/quality_report")
    version = staging_refresh(spark, raw, f"{dest}/staging", spec, compat=compat)
    published = {n: read_published(spark, f"{dest}/staging", n, version) for n in STAGING_KEYS}
    nulls = {r["table_name"]: r["null_columns"] for r in manifest_of(spark, version).collect()} if compat else None
    export_tables(published, STAGING_KEYS, f"{version}/export", compat=compat, null_columns=nulls)
    numbered = final_dataset(published["employees"], published["departments"],
                             published["sales_metrics"], published["support_metrics"])
    export_final_dataset(numbered, f"{version}/export/final_dataset", compat=compat)
    return numbered


def incremental_insert(
    spark: SparkSession, target_root: str, batch: DataFrame, key: str, initial: DataFrame | None = None,
) -> DataFrame:
    """Append the batch rows whose key is new to the target table, reading only the part of it that may hold them.

    The target consists of published versions, each with rows of its own: the
    initial table, then one per insert. A version counts once its manifest is
    written, and every attempt writes a new one, so a rerun after a stop finds
    exactly what was completed. Existing keys are never touched; batch columns
    that the target lacks are dropped and target columns that the batch lacks
    are NULL. Returns the target with ``new_row``.

    Every version is stored in folders by the key's hash. Their number is set by
    the size of the initial table and kept in its manifest; a batch is compared
    only with the folders that its own keys fall in.
    """
    versions = complete_versions(spark, target_root)
    if not versions:
        if initial is None:
            raise FileNotFoundError(f"no target table at {target_root}")
        buckets = min(MOST_BUCKETS, max(LEAST_BUCKETS, initial.count() // ROWS_PER_BUCKET))
        versions = [_publish_bucketed(spark, target_root, initial, key, buckets)]
    facts = manifest_of(spark, versions[0]).first()
    # A version without rows has no folders to tell its columns from.
    buckets, reader = facts["buckets"], spark.read.schema(StructType.fromJson(json.loads(facts["schema"])))
    parts = [reader.parquet(f"{v}/rows") for v in versions]
    target = union_all(parts)
    checkpoint_root(spark)
    aligned = batch.select(*[
        (F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields if f.name != BUCKET
    ]).checkpoint()
    touched = [r[0] for r in aligned.select(_bucket(key, buckets)).distinct().collect()]  # at most one row per folder
    new = insert_new_keys(target.where(F.col(BUCKET).isin(touched)), aligned, [key])
    version = _publish_bucketed(spark, target_root, new, key, buckets)
    first, *later = [p.drop(BUCKET) for p in [*parts, reader.parquet(f"{version}/rows")]]
    return union_all([first.withColumn("new_row", F.lit(False)), *[p.withColumn("new_row", F.lit(True)) for p in later]])


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _publish_bucketed(spark: SparkSession, root: str, rows: DataFrame, key: str, buckets: int) -> str:
    """Publish ``rows`` in folders by the hash of ``key``; a folder with very many rows gets several files."""
    placed = rows.withColumn(BUCKET, _bucket(key, buckets)).hint("rebalance", F.col(BUCKET))
    return publish_version(spark, root, {"rows": placed}, extra={"buckets": buckets, "schema": placed.schema.json()}, partition_by=(BUCKET,))


def staff_batch(feed: DataFrame, dept_dim: DataFrame, spec: FeedSpec = EMPLOYEE_SPEC) -> DataFrame:
    """Staging employees built from the feed, keyed to the published
    department dimension by name."""
    win = winners(typed_rows(clean_records(feed, spec), spec), spec)
    d = dept_dim.select(F.col("department_name").alias("__name"), "department_id")
    looked = win.join(d, F.col(spec.category) == F.col("__name"), "left")
    return looked.select(*EMPLOYEE_COLUMNS)
