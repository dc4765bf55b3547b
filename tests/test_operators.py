"""Operators checked against brute-force Python on small rows built here,
odd rows included (NULLs, ties, repeated keys, Unicode white space)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import round_money, to_number, truncate_int
from tablewright.functions.text import strip_space, title_case
from tablewright.operators.dedup import drop_exact_duplicates, insert_new_keys, keep_first_per_key
from tablewright.operators.numbering import number_rows
from tablewright.operators.quantiles import exact_quantiles
from tablewright.sources.csv_lines import csv_positional_scan, malformed_lines, split_record


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", None]), rng.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, grp string, v int")
    got = number_rows(df, ["v", "id"], partition_by=["grp"], name="pos", num_partitions=5).collect()
    for grp in ("a", "b", None):
        members = sorted((r for r in rows if r[1] == grp), key=lambda r: (r[2], r[0]))
        want = {r[0]: i + 1 for i, r in enumerate(members)}
        assert {r["id"]: r["pos"] for r in got if r["grp"] == grp} == want


def test_number_rows_dense_with_ties(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "id int, v int")
    got = sorted(r["position"] for r in number_rows(df, ["v"], num_partitions=4).collect())
    assert got == list(range(1, 101))


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y"]), rng.choice([None, rng.uniform(-5, 50), 7.0])) for i in range(400)]
    rows.append((1000, "z", 1.0))  # a group with one value
    df = spark.createDataFrame(rows, "id int, g string, v double")
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], tiebreak="id").collect()}
    for g in ("x", "y", "z"):
        vals = np.array([r[2] for r in rows if r[1] == g and r[2] is not None])
        for k, p in probs.items():
            assert got[g][k] == pytest.approx(float(np.percentile(vals, p * 100)), rel=1e-12)


def test_quantile_example_from_four_values(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "id int, v double")
    r = exact_quantiles(df, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, tiebreak="id").first()
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 4.75)


def test_keep_first_per_key_and_exact_duplicates(spark):
    rows = [(1, "k", "a"), (2, "k", "b"), (3, None, "c"), (4, None, "c"), (5, "j", None), (6, "j", None)]
    df = spark.createDataFrame(rows, "o int, key string, val string")
    firsts = sorted(r["o"] for r in keep_first_per_key(df, ["key"], "o").collect())
    assert firsts == [1, 3, 5]
    distinct = sorted(r["o"] for r in drop_exact_duplicates(df, ["key", "val"], "o").collect())
    assert distinct == [1, 2, 3, 5]


def test_insert_new_keys_first_writer_wins(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    batch = spark.createDataFrame([(10, 1, "new"), (11, 2, "second"), (9, 2, "first")], "o int, k int, v string")
    got = insert_new_keys(target, batch, ["k"], order="o").select("k", "v").collect()
    assert [tuple(r) for r in got] == [(2, "first")]


def test_to_number(spark):
    texts = [" 42 ", "1e3", ".5", "+7", "-3.25", "1,000", "1_000", "5d", "0x1p3", "NaN", "inf", "$5", "ten", "", None]
    want = [42.0, 1000.0, 0.5, 7.0, -3.25] + [None] * 10
    assert _one_column(spark, texts, to_number) == want


def test_truncate_and_money(spark):
    df = spark.createDataFrame([(41.9,), (-0.5,), (3e10,), (1.005,), (-2.345,), (None,)], "x double")
    rows = df.select(truncate_int("x").alias("i"), round_money("x").alias("m")).collect()
    assert [r["i"] for r in rows] == [41, 0, None, 1, -2, None]
    assert [r["m"] for r in rows] == [Decimal("41.90"), Decimal("-0.50"), None, Decimal("1.01"), Decimal("-2.35"), None]


def test_parse_date(spark):
    texts = ["2017-03-04", "03/04/2017", "13/04/2017", " 2017/5/6 ", "20170102", "March 4, 2017",
             "Mar 4, 2017", "4 mar 2017", "4-MAR-2017", "2017-03-04T10:30:00", "2017-03-04 9:05",
             "2017-02-30", "03/04/99", "2017", "junk", "", None]
    want = [dt.date(2017, 3, 4), dt.date(2017, 3, 4), dt.date(2017, 4, 13), dt.date(2017, 5, 6),
            dt.date(2017, 1, 2), dt.date(2017, 3, 4), dt.date(2017, 3, 4), dt.date(2017, 3, 4),
            dt.date(2017, 3, 4), dt.date(2017, 3, 4), dt.date(2017, 3, 4)] + [None] * 6
    assert _one_column(spark, texts, parse_date) == want


def test_strip_and_title_case(spark):
    texts = ["\t kaldora\n", " guinea-bissau ", "côte d'ivoire", "USA", "a1b", "  ", None, "new  york"]
    stripped = _one_column(spark, texts, strip_space)
    assert stripped == ["kaldora", "guinea-bissau", "côte d'ivoire", "USA", "a1b", "", None, "new  york"]
    titled = _one_column(spark, stripped, title_case)
    assert titled == ["Kaldora", "Guinea-Bissau", "Côte D'Ivoire", "Usa", "A1B", "", None, "New  York"]
    assert _one_column(spark, titled, title_case) == titled


def test_csv_lines(spark):
    # Made-up CSV lines: a header, a quoted name with a comma and doubled
    # quotes, a short row, a long row, a blank line and a trailing CR.
    lines = [
        (1, "f.csv", 1, "ID,Name,Age,Dept,Date,Years,Country,Salary,Perf,Sales,Support"),
        (2, "f.csv", 2, '7,"Lee, ""Al""",30,Sales,2020-01-01,3,Kaldora,100,4,5,\r'),
        (3, "f.csv", 3, "8,Bo"),
        (4, "f.csv", 4, "9,C,1,Sales,d,1,X,1,1,1,1,extra"),
        (5, "f.csv", 5, "   "),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    rows = {r["line_id"]: r for r in csv_positional_scan(df).collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2]["name"] == 'Lee, "Al"' and rows[2]["support_rating"] == "\r" and not rows[2]["corrupt"]
    assert rows[3]["name"] == "Bo" and rows[3]["age"] is None and rows[3]["corrupt"]
    assert rows[4]["support_rating"] == "1" and rows[4]["corrupt"]
    bad = {r["line_id"]: (r["field_count"], r["problem"]) for r in malformed_lines(df).collect()}
    assert bad == {3: (2, "short"), 4: (12, "long")}


def test_value_bands_match_brute_force(spark):
    from collections import Counter
    import math

    from tablewright.operators.profile import value_bands

    rng = random.Random(11)
    # Made-up rows: a hot group, NULL values, negatives, values on band edges.
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b"]),
             rng.choice([None, -5.0, 0.0, 20_000.0, 19_999.99, 45_000.5, rng.uniform(0, 200_000)]))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = [(r.g, r.band_start, r.band_end, r.n) for r in value_bands(df, "v", 20_000, ["g"], name="n").collect()]
    counts = Counter((g, None if v is None else math.floor(v / 20_000) * 20_000.0) for g, v in rows)
    want = [(g, s, None if s is None else s + 20_000.0, n) for (g, s), n in counts.items()]
    key = lambda t: (t[0], -math.inf if t[1] is None else t[1])
    assert sorted(got, key=key) == sorted(want, key=key)
    assert sum(t[3] for t in got) == len(rows)


@pytest.mark.parametrize(("line", "fields"), [
    ('7,"Lee, Al"\r', ["7", "Lee, Al\r"]),
    ('"a ""b""",,', ['a "b"', "", ""]),
    (",x,", ["", "x", ""]),
    ('a"b,c"d,e', ['a"b', 'c"d', "e"]),
    ('"a"  ,b', ["a  ", "b"]),
    ("one", ["one"]),
])
def test_split_record(spark, line, fields):
    assert _one_column(spark, [line], split_record) == [fields]


def test_many_quotes_in_a_line(spark):
    """A made-up line of nothing but quotes."""
    (fields,) = _one_column(spark, ['"' * 400_000 + ",x"], split_record)
    assert fields == ['"' * 199_999, "x"]


def test_duplicates_of_rows_and_keys_in_one_pass(spark):
    from tablewright.operators.profile import duplicate_count

    rows = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", None), ("2", None), (None, "a"), (None, None), (None, None)], "k string, v string")
    for df in (rows, rows.limit(0)):
        found = duplicate_count(df, ["k", "v"], key="k").first()
        assert tuple(found) == (duplicate_count(df, ["k", "v"]).first()[0], duplicate_count(df, ["k"]).first()[0])
    assert tuple(duplicate_count(rows, ["k", "v"], key="k").first()) == (3, 5)


def test_periods_of_a_key_that_fills_most_slices(spark):
    from tablewright.operators.history import state_periods

    random.seed(5)
    states = [None, "a", "a", "a", "b"]
    rows = [(k, t, random.choice(states) if t % 50 < 9 else "a") for k, n in ((1, 3), (2, 900), (3, 40), (4, 1)) for t in range(n)]
    wanted = []
    for k, t, v in rows:
        if wanted and wanted[-1][0] == k and wanted[-1][2] == v:
            wanted[-1][5] += 1
            continue
        same = wanted and wanted[-1][0] == k
        if same:
            wanted[-1][4] = t
        wanted.append([k, wanted[-1][1] + 1 if same else 1, v, t, None, 1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = state_periods(spark.createDataFrame(rows, "k int, t int, v string").repartition(5), "k", ["t"], ["v"])
        assert sorted(map(list, found.collect()), key=lambda r: r[:2]) == wanted
        assert not state_periods(spark.createDataFrame([], "k int, t int, v string"), "k", ["t"], ["v"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
