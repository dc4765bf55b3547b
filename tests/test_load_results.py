"""Results of the load's jobs beside the same steps in plain Python, on the odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal

import plain
import pytest

from tablewright.jobs import cleaning, loading, profiling
from tablewright.plans.file_loads import strict_file_load
from tablewright.plans.publish import latest_version, read_published
from tablewright.spec import FEED_COLUMNS, NUMERIC_COLUMNS

WIDE = ["employee_id", "name", "age", "department", "date_of_joining", "years_of_experience", "country", "salary", "performance_rating", "total_sales", "support_rating"]


@pytest.fixture(scope="module")
def feed(spark, odd_dir) -> list[dict]:
    return [r.asDict() for r in spark.read.parquet(f"{odd_dir}/hr_feed.parquet").collect()]


def _rows(df, columns=None) -> Counter:
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.select(*(columns or df.columns)).collect())


def _owned(row: dict) -> dict:
    owner = row["department"]
    return row | {"total_sales": row["total_sales"] if owner == "Sales" else None, "support_rating": row["support_rating"] if owner == "Support" else None}


def test_clean_and_typed_rows(spark, odd_dir, feed):
    clean = [plain.repaired(r) for r in plain.valid(plain.first_rows(list(map(plain.marked, feed)), lambda r: r["employee_id"]))]
    columns = ["load_id", *WIDE]
    assert _rows(cleaning.clean_employee_records(spark, odd_dir), columns) == Counter(tuple(r[c] for c in columns) for r in clean)
    wanted = Counter((*(r[c] for c in columns), tuple(r["violations"])) for r in map(plain.typed, clean))
    assert _rows(cleaning.typed_employee_rows(spark, odd_dir), [*columns, "violations"]) == wanted


def test_quarantine_keeps_fields_as_received(spark, odd_dir, feed):
    raw = {r["load_id"]: tuple(r[c] for c in FEED_COLUMNS) for r in feed}
    wanted = Counter((r["load_id"], tuple(r["violations"]), raw[r["load_id"]]) for r in plain.typed_rows(feed) if r["violations"])
    assert _rows(loading.quarantine_rows(spark, odd_dir)) == wanted


def test_whole_load(spark, odd_dir, feed):
    rows = sorted(map(_owned, plain.employees(feed)), key=lambda r: r["employee_id"])
    wanted = Counter((i, *(r[c] for c in WIDE)) for i, r in enumerate(rows, 1))
    assert _rows(loading.employee_elt(spark, odd_dir), ["position", *WIDE]) == wanted


def _history(feed: list[dict]) -> list[dict]:
    rows = [_owned(r) for r in (plain.typed(plain.repaired(r)) for r in plain.valid(list(map(plain.marked, feed)))) if not r["violations"]]
    out: list[dict] = []
    for row in sorted(rows, key=lambda r: (r["employee_id"], r["submitted_at"], r["load_id"])):
        last = out[-1] if out and out[-1]["employee_id"] == row["employee_id"] else None
        if last and all(last[c] == row[c] for c in WIDE):
            last["rows"] += 1
            continue
        if last:
            last["valid_to"] = row["submitted_at"]
        out.append(row | {"version": last["version"] + 1 if last else 1, "valid_from": row["submitted_at"], "valid_to": None, "rows": 1})
    return out


def test_strict_file_load(spark, odd_dir, feed, tmp_path):
    files = defaultdict(list)
    for row in sorted(feed, key=lambda r: r["load_id"]):
        files[row["source_file"]].append(row)
    wanted, last = {}, None
    for name, rows in files.items():
        broken = [r["load_id"] for r in plain.typed_rows(rows) if r["violations"]]
        wanted[name] = [name, len(rows), len(broken), min(broken, default=None), not broken, 0 if broken else len(plain.employees(rows)), False]
        last = last if broken else name
    wanted[last][-1] = True
    root = str(tmp_path)
    found = strict_file_load(spark, spark.read.parquet(f"{odd_dir}/hr_feed.parquet"), root)
    assert _rows(found) == Counter(map(tuple, wanted.values()))
    stays = {r.employee_id for r in read_published(spark, root, "employees").collect()}
    assert stays == {r["employee_id"] for r in plain.employees(files[last])}


def test_a_bad_file_leaves_the_tables_of_the_good_one_before(spark, tmp_path):
    # Made up for the test: the second file has an age that no employee can have.
    row = dict.fromkeys(FEED_COLUMNS) | {"name": "A", "department": "Sales", "age": "30"}
    rows = [row | {"load_id": i, "source_file": f, "employee_id": str(i)} | more for i, f, more in ((1, "a", {}), (2, "b", {"age": "300"}), (3, "b", {}))]
    schema = "load_id bigint, source_file string, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    load = lambda part: {r.source_file: r for r in strict_file_load(spark, spark.createDataFrame(part, schema), str(tmp_path)).collect()}
    found = load(rows)
    assert found["a"].current and not found["b"].published and found["b"].first_violation == 2
    stays = latest_version(spark, str(tmp_path))
    assert not load(rows[1:])["b"].current
    assert latest_version(spark, str(tmp_path)) == stays
    load([*rows, row | {"load_id": 4, "source_file": "c", "employee_id": "4"}])
    assert [r.employee_id for r in read_published(spark, str(tmp_path), "employees").collect()] == [4]


def test_format_inventory(spark, odd_dir, feed):
    wanted: dict = {}
    for row in sorted(map(plain.marked, feed), key=lambda r: r["load_id"]):
        for c in ("date_of_joining", *NUMERIC_COLUMNS):
            if (text := row[c]) is not None:
                lost = (plain.date if c == "date_of_joining" else plain.number)(text) is None
                entry = wanted.setdefault((c, re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", text))), [0, 0, None])
                entry[0] += 1
                entry[1] += lost
                entry[2] = entry[2] if entry[2] is not None or not lost else text
    assert _rows(profiling.format_inventory(spark, odd_dir)) == Counter((*k, *v) for k, v in wanted.items())
