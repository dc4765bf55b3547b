"""Loading folders of CSV files."""

from __future__ import annotations

import csv
import os
import tempfile

from tablewright.jobs.loading import raw_feed_load
from tablewright.plans.load import csv_folder_load
from tablewright.plans.publish import latest_version, manifest_of
from tablewright.sources.csv_files import read_csv_folder
from tablewright.spec import MISSING_MARKERS


def test_records_keep_their_text_and_order(spark):
    # Made-up uploads with line breaks, quotes and missing markers inside fields.
    folder = tempfile.mkdtemp(prefix="uploads-")
    for name, text in {
        "b.csv": 'x,y\n3,"last, one"\n3,"last, one"\n',
        "a.csv": 'other,names\n1,"two\nlines"\n 2 ,"say ""hi"""\nNA,\n#4,"a\r\nb"\n',
    }.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    found = read_csv_folder(spark, folder, ("k", "v")).orderBy("id").collect()
    assert [(r["id"], r["k"], r["v"]) for r in found] == [
        (1, "1", "two\nlines"), (2, " 2 ", 'say "hi"'), (3, None, None), (4, "#4", "a\r\nb"), (5, "3", "last, one"), (6, "3", "last, one"),
    ]
    assert [r["source_file"].rsplit("/", 1)[1] for r in found] == ["a.csv"] * 4 + ["b.csv"] * 2


def test_a_second_load_replaces_the_first(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    for number, rows in enumerate((3, 2)):
        folder = os.path.join(root, f"uploads{number}")
        os.mkdir(folder)
        with open(os.path.join(folder, "staff.csv"), "w") as file:
            file.write("header\n" + "".join(f"{i},Name {i},,,,,,,,,\n" for i in range(rows)))
        loaded = csv_folder_load(spark, folder, os.path.join(root, "layers"))
        assert [r["employee_id"] for r in loaded.orderBy("id").collect()] == [str(i) for i in range(rows)]


def test_over_long_records_are_rejected_and_counted(spark):
    # Made-up uploads: one record has a field too many, one has too few.
    root = tempfile.mkdtemp(prefix="raw-")
    folder = os.path.join(root, "uploads")
    os.mkdir(folder)
    row = lambda *fields: ",".join(fields) + "\n"
    with open(os.path.join(folder, "staff.csv"), "w") as file:
        file.write("header\n" + row("1", *"abcdefghij") + row("2", '"x,\ny"', *"bcdefghij", "extra") + row("3", "short") + row("4", '"p,\nq"', *"bcdefghij"))
    loaded = csv_folder_load(spark, folder, os.path.join(root, "layers")).orderBy("id").collect()
    assert [(r["id"], r["employee_id"], r["name"], r["support_rating"]) for r in loaded] == [(1, "1", "a", "j"), (2, "3", "short", None), (3, "4", "p,\nq", "j")]
    version = latest_version(spark, os.path.join(root, "layers", "sources", "raw_data"))
    assert [(r["row_count"], r["rejected_long"]) for r in manifest_of(spark, version).collect()] == [(3, 1)]


def test_lines_become_the_raw_table_in_order(spark, odd_dir):
    found = [tuple(r) for r in raw_feed_load(spark, odd_dir).orderBy("id").collect()]
    lines = spark.read.parquet(f"{odd_dir}/hr_feed_lines.parquet").orderBy("file_name", "line_no").collect()
    wanted = []
    for r in lines:
        fields = next(csv.reader([r.line])) if r.line_no != 1 and r.line.strip() else []
        if 0 < len(fields) <= 11:
            wanted.append(fields[0] if fields[0] not in MISSING_MARKERS else None)
    assert [r[0] for r in found] == list(range(1, len(wanted) + 1))
    assert [r[1] for r in found] == wanted
