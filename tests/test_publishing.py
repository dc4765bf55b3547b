"""All-or-nothing publishing and rerunnable inserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.plans.layers import current_table, reset_layers
from tablewright.plans.load import ConstraintViolation, export_final_dataset, final_dataset, incremental_insert, raw_feed_load, staging_refresh
from tablewright.plans.publish import latest_version, publish_version, read_published
from tablewright.sources.tables import read_table
from tablewright.sources.workspace import new_version_name


def test_failed_publish_leaves_previous_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="publish-"), "staging")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = publish_version(spark, root, {"t1": good, "t2": good})
    assert latest_version(spark, root) == first

    broken = good.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        publish_version(spark, root, {"t1": good, "t2": broken})
    assert latest_version(spark, root) == first
    assert sorted(tuple(r) for r in read_published(spark, root, "t1").collect()) == [(1, "a"), (2, "b")]

    second = publish_version(spark, root, {"t1": good.where("k = 1"), "t2": good})
    assert latest_version(spark, root) == second
    assert read_published(spark, root, "t1").count() == 1


def test_incremental_insert_twice_equals_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="insert-"), "staff")
    initial = spark.createDataFrame([(1, "old"), (1, "older"), (2, "kept")], "employee_id long, name string")
    batch = spark.createDataFrame([(2, "ignored"), (3, "new")], "employee_id long, name string")
    once = incremental_insert(spark, root, batch, "employee_id", initial=initial)
    rows_once = sorted(tuple(r) for r in once.collect())
    assert rows_once == [(1, "old", False), (1, "older", False), (2, "kept", False), (3, "new", True)]
    twice = incremental_insert(spark, root, batch, "employee_id", initial=initial)
    assert sorted(tuple(r) for r in twice.collect()) == rows_once


def test_insert_reads_only_the_folders_of_its_keys(spark):
    """The rest of the target is made unreadable, which an insert that read it would notice."""
    root = os.path.join(tempfile.mkdtemp(prefix="insert-"), "staff")
    initial = spark.range(1000).select(F.col("id").alias("employee_id"), F.lit("old").alias("name"))
    none = initial.limit(0)
    assert incremental_insert(spark, root, none, "employee_id", initial=initial).where("new_row").count() == 0
    first = min(os.listdir(root))
    folders = {f.name: f.path for f in os.scandir(f"{root}/{first}/rows") if f.is_dir()}
    assert len(folders) == 16
    batch = spark.createDataFrame([(5, "ignored"), (1005, "new")], "employee_id long, name string")
    wanted = {r[0] for r in batch.select(F.concat(F.lit("key_bucket="), F.pmod(F.xxhash64("employee_id"), F.lit(16)))).collect()}
    for name in folders.keys() - wanted:
        for file in os.scandir(folders[name]):
            if file.name.endswith(".parquet"):
                with open(file.path, "wb") as f:
                    f.write(b"not a table")
    incremental_insert(spark, root, batch, "employee_id")
    assert [tuple(r) for r in read_published(spark, root, "rows").select("employee_id", "name").collect()] == [(1005, "new")]


def test_insert_into_an_empty_table(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="insert-"), "staff")
    batch = spark.createDataFrame([(2, "b"), (3, "c")], "employee_id int, name string")
    initial = spark.createDataFrame([], "name string, employee_id long, loaded_at timestamp")
    for _ in range(2):
        got = incremental_insert(spark, root, batch, "employee_id", initial=initial)
        assert sorted(map(tuple, got.collect())) == [("b", 2, None, True), ("c", 3, None, True)]


def test_wide_dataset_is_exported_in_its_order_with_one_sort(spark):
    """A third of the rows belong to one employee; they are spread over several slices."""
    employees = spark.range(200).selectExpr(
        "cast(id as int) employee_id", "'n' name", "30 age", "1 department_id", "date'2020-01-01' date_of_joining", "1 years_of_experience",
        "'x' country", "cast(1 as decimal(12,2)) salary", "3 performance_rating",
    )
    departments = spark.createDataFrame([(1, "Sales")], "department_id int, department_name string")
    sales = spark.range(100).selectExpr("77 employee_id", "cast(id as decimal(12,2)) total_sales")
    support = spark.createDataFrame([], "employee_id int, support_rating int")
    numbered = final_dataset(employees, departments, sales, support)
    path = os.path.join(tempfile.mkdtemp(prefix="wide-"), "out")
    assert export_final_dataset(numbered, path) == 299
    parts = [[line.split(",") for line in open(f.path).read().splitlines()[1:]] for f in sorted(os.scandir(path), key=lambda f: f.name) if f.name.startswith("part-")]
    rows = [(int(r[0]), float(r[9] or 0)) for part in parts for r in part]
    assert rows == sorted(rows)
    assert sum(any(r[0] == "77" for r in part) for part in parts) > 1


def test_insert_after_a_stop_equals_an_undisturbed_one(spark):
    """A stop leaves a version without manifest; it holds a part of the copy or of the insert."""
    root = os.path.join(tempfile.mkdtemp(prefix="insert-"), "staff")
    initial = spark.createDataFrame([(1, "old"), (2, "kept"), (4, "last")], "employee_id long, name string")
    batch = spark.createDataFrame([(2, "ignored"), (3, "new")], "employee_id long, name string")
    wanted = [(1, "old", False), (2, "kept", False), (3, "new", True), (4, "last", False)]
    initial.limit(1).write.parquet(f"{root}/{new_version_name()}/rows")
    os.makedirs(f"{root}/{new_version_name()}/rows/_temporary/0")
    assert sorted(map(tuple, incremental_insert(spark, root, batch, "employee_id", initial=initial).collect())) == wanted
    batch.write.parquet(f"{root}/{new_version_name()}/rows")
    assert sorted(map(tuple, incremental_insert(spark, root, batch, "employee_id", initial=initial).collect())) == wanted


def test_raw_table_is_replaced_in_place_and_reset(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="layers-")
    lines = read_table(spark, odd_dir, "hr_feed_lines")
    assert raw_feed_load(spark, lines, root).count() > 10
    half = lines.where("line_no < 5")
    second = raw_feed_load(spark, half, root).count()
    assert current_table(spark, root, "sources", "raw_data").count() == second
    with pytest.raises(Exception, match="boom"):
        raw_feed_load(spark, half.withColumn("line", F.raise_error(F.lit("boom")).cast("string")), root)
    assert current_table(spark, root, "sources", "raw_data").count() == second
    report = reset_layers(spark, root).collect()
    assert {(r["table_name"], r["rows_before"], r["rows_after"]) for r in report} == {
        ("raw_data", second, 0), *[(t, 0, 0) for t in ("departments", "employees", "sales_metrics", "support_metrics")]
    }
    assert [r["column_name"] for r in report if r["table_name"] == "departments"] == ["department_id", "department_name"]


def test_a_violation_can_stop_the_refresh(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(ConstraintViolation):
        staging_refresh(spark, read_table(spark, odd_dir, "hr_feed"), root, on_violation="fail")
    assert latest_version(spark, root) is None


def test_sorted_csv_round_trip(spark):
    from tablewright.sources.csv_sink import read_csv_back, write_sorted_csv

    # Made-up rows with quotes, commas, an empty text, a NULL and edge spaces.
    rows = [
        (3, 'Lee, "Al"', dt.date(2020, 1, 2), Decimal("10.50")),
        (1, " padded ", None, None),
        (2, "", dt.date(1999, 12, 31), Decimal("-0.01")),
        (4, None, dt.date(2021, 2, 28), Decimal("1234567890.12")),
    ]
    schema = "employee_id int, name string, joined date, salary decimal(12,2)"
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_sorted_csv(df, path, ["employee_id"])
    back = read_csv_back(spark, path, df.schema).collect()
    assert [r["employee_id"] for r in back] == [1, 2, 3, 4]
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_metric_tables_and_employees_share_the_winners(spark, odd_dir, monkeypatch):
    from tablewright.plans import load

    plans = {}

    def noted(spark, root, tables, **more):
        plans.update({name: t._jdf.queryExecution().executedPlan().toString() for name, t in tables.items()})
        return publish_version(spark, root, tables, **more)

    monkeypatch.setattr(load, "publish_version", noted)
    load.staging_refresh(spark, read_table(spark, odd_dir, "hr_feed"), tempfile.mkdtemp(prefix="winners-"))
    assert not [name for name in ("sales_metrics", "support_metrics") if "Exchange" in plans[name]]


def test_export_report_comes_from_the_written_rows(spark):
    from tablewright.plans.load import export_tables

    path = tempfile.mkdtemp(prefix="export-")
    rows = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (3, "c")], "id int, name string").repartition(3)
    rows.write.parquet(f"{path}/some")
    rows.where("id > 9").write.parquet(f"{path}/none")
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in ("some", "none")}
    for compat in (False, True):
        report = export_tables(tables, dict.fromkeys(tables, "id"), f"{path}/csv-{compat}", compat=compat)
        assert sorted(map(tuple, report.collect())) == [("none", 0, None, None), ("some", 4, 1, 3)]
        assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()


def test_compat_export_knows_null_columns_from_the_manifest(spark, monkeypatch):
    from tablewright.plans.load import export_tables
    from tablewright.plans.publish import manifest_of

    root = tempfile.mkdtemp(prefix="nulls-")
    full = spark.createDataFrame([(1, 5, "a"), (2, 6, None)], "id int, age int, name string")
    tables = {"full": full, "gaps": full.withColumn("age", F.when(F.col("id") == 2, F.col("age"))), "none": full.limit(0)}
    version = publish_version(spark, root, tables, note_nulls=True)
    nulls = {r["table_name"]: r["null_columns"] for r in manifest_of(spark, version).collect()}
    assert nulls == {"full": ["name"], "gaps": ["age", "name"], "none": []}
    assert "null_columns" not in manifest_of(spark, publish_version(spark, root, tables)).columns

    text = lambda path: {name: sorted(r.value for r in spark.read.text(f"{path}/{name}").collect()) for name in tables}
    export_tables(tables, dict.fromkeys(tables, "id"), f"{root}/looked", compat=True)
    monkeypatch.setattr(type(full), "first", None)  # no pass that looks for NULLs
    export_tables(tables, dict.fromkeys(tables, "id"), f"{root}/known", compat=True, null_columns=nulls)
    assert text(f"{root}/known") == text(f"{root}/looked")
    assert "2,6.0," in text(f"{root}/known")["gaps"]


def test_compat_metrics_shuffle_only_their_columns(spark, odd_dir):
    from tablewright.plans.cleaning import clean_records
    from tablewright.plans.staging import normalize, typed_rows

    typed = typed_rows(clean_records(read_table(spark, odd_dir, "hr_feed"), compat=True)).checkpoint()
    tables = normalize(typed, compat=True)
    for table, measure in ((tables.sales_metrics, "total_sales"), (tables.support_metrics, "support_rating")):
        plan = table._jdf.queryExecution().executedPlan().toString()
        chosen = next(line for line in plan.splitlines() if "partial_min" in line)
        assert measure in chosen and "country" not in chosen and "name" not in chosen
        first = {}
        for r in typed.where(F.size("violations") == 0).orderBy("load_id").collect():
            if r["department"] == {"total_sales": "Sales", "support_rating": "Support"}[measure]:
                first.setdefault(r["employee_id"], r[measure])
        assert sorted(map(tuple, table.collect())) == sorted(first.items())
