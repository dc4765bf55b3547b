"""Reports on whole feeds beside plain Python: withdrawn files, repeated people, stored profiles, frequent values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import plain
import pytest
from pyspark.sql import functions as F
from tablewright.operators import profile
from tablewright.operators.profile import frequent_values
from tablewright.plans.profile_store import profile_report, store_profiles
from tablewright.plans.publish import complete_versions
from tablewright.plans.withdrawal import withdrawal_impact
from tablewright.spec import FEED_COLUMNS, NUMERIC_COLUMNS

SHOWN = ["name", "age", "department", "date_of_joining", "years_of_experience", "country", "salary", "performance_rating"]


def _facts(row: dict) -> tuple:
    return (*(row[c] for c in SHOWN), row["department"] == "Sales" and row["total_sales"], row["department"] == "Support" and row["support_rating"])


def _impact(feed: list[dict]) -> set:
    load = lambda rows: {r["employee_id"]: _facts(r) for r in plain.employees(rows)}
    now, wanted = load(feed), set()
    for file in {r["source_file"] for r in feed}:
        then = load([r for r in feed if r["source_file"] != file])
        wanted |= {(file, e, "lost" if e not in then else "gained" if e not in now else "changed") for e in now.keys() | then.keys() if now.get(e) != then.get(e)}
    return wanted


def test_withdrawal_equals_a_load_without_each_file(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/hr_feed.parquet").withColumn("source_file", F.concat(F.lit("part"), F.pmod(F.hash("load_id"), F.lit(9))))
    found = [tuple(r) for r in withdrawal_impact(feed).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _impact([r.asDict() for r in feed.collect()])


def test_withdrawal_brings_back_rows_behind_invalid_ones(spark):
    # Made up for the test: ids 1 and "1.0" are one employee, and file a holds an invalid first row of id 2.
    row = dict.fromkeys(FEED_COLUMNS) | {"name": "A", "department": "Sales", "age": "30"}
    rows = [
        row | {"load_id": i, "source_file": f, "employee_id": e} | more
        for i, (f, e, more) in enumerate([
            ("a", "1", {}), ("a", "2", {"department": "None"}), ("b", "1.0", {"age": "31"}), ("b", "2", {}), ("c", "1", {}), ("c", "3", {}), ("c", None, {}), ("d", "2", {"age": "300"}),
        ])
    ]
    schema = "load_id bigint, source_file string, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    found = {tuple(r) for r in withdrawal_impact(spark.createDataFrame(rows, schema)).collect()}
    assert found == _impact(rows) == {("a", 1, "changed"), ("a", 2, "gained"), ("c", 3, "lost")}


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _people(rows: list[tuple]) -> set:
    person = {r[0]: r[0] for r in rows}
    tidy = [(r[0], "".join(r[1].lower().split()), r[2:]) for r in rows]
    for i, (a, name, facts) in enumerate(tidy):
        for b, other, more in tidy[:i]:
            if sum(x == y and x is not None for x, y in zip(facts, more)) >= 2 and _near(name, other):
                old, new = max(person[a], person[b]), min(person[a], person[b])
                person = {k: new if v == old else v for k, v in person.items()}
    sizes = Counter(person.values())
    return {(k, v, sizes[v]) for k, v in person.items() if sizes[v] > 1}


@pytest.fixture
def feed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/hr_feed.parquet")


def test_stored_profiles(spark, feed, tmp_path):
    root = str(tmp_path)
    half = feed.where("load_id <= 500")
    store_profiles(spark, half, root)
    found = profile_report(store_profiles(spark, feed, root)).collect()
    assert len(complete_versions(spark, root)) == 2
    store_profiles(spark, feed, root)
    assert len(complete_versions(spark, root)) == 2, "nothing was new"
    cells = defaultdict(list)
    for row in map(plain.marked, (r.asDict() for r in feed.collect())):
        for c in FEED_COLUMNS:
            cells[row["source_file"], c].append(row[c])
            cells[None, c].append(row[c])
    assert {(r.source_file, r.column_name) for r in found} == cells.keys() and len(found) == len(cells)
    for r in found:
        texts = cells[r.source_file, r.column_name]
        exact = len(set(texts) - {None})
        assert (r.rows, r.missing) == (len(texts), texts.count(None))
        assert abs(r.distinct - exact) <= max(1, exact / 10)
        numbers = sorted(x for x in map(plain.number, texts) if x is not None) if r.column_name in NUMERIC_COLUMNS else []
        assert (r.min, r.max) == ((numbers[0], numbers[-1]) if numbers else (None, None))
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not numbers:
                assert value is None
                continue
            low, high = bisect_left(numbers, value) + 1, bisect_right(numbers, value)
            room = 0.02 * len(numbers) + 1
            assert low <= high and low - room <= q * len(numbers) <= high + room


def test_frequent_values_among_many_rare_ones(spark):
    rows = spark.range(300_000).select(F.when(F.col("id") % 10 < 3, F.concat(F.lit("hot"), F.col("id") % 50)).when(F.col("id") % 10 < 9, F.col("id").cast("string")).alias("k"))
    exact = rows.where("k is not null").groupBy("k").count().where("count >= 270").collect()
    assert {tuple(r) for r in frequent_values(rows, "k").collect()} == {tuple(r) for r in exact}
    assert frequent_values(rows.where("k is null"), "k").collect() == []


def test_formats_are_counted_without_sorting_texts(spark):
    # Made-up texts; order 3 comes twice, and one row has none.
    rows = [(5, "x1"), (3, "b2"), (3, "a2"), (4, "12"), (None, "?"), (1, "?!"), (2, "?"), (6, None)]
    made = spark.createDataFrame(rows, "place bigint, v string")
    parsers = {"v": F.col("v").try_cast("int")}
    found = {tuple(r) for r in profile.format_inventory(made, parsers, "place").collect()}
    assert found == {("v", "a9", 3, 3, "a2"), ("v", "99", 1, 0, None), ("v", "?", 2, 2, "?"), ("v", "?!", 1, 1, "?!")}
    plan = profile.format_counts(made.withColumnRenamed("place", "__order"), parsers)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
