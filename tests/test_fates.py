"""Row fates and the cleaning funnel tell the same story."""

from __future__ import annotations

import os
from collections import Counter

from tablewright.jobs import loading
from tablewright.plans.cleaning import clean_records
from tablewright.plans.staging import typed_rows, winners

STAGES = ("loaded", "exact_dedup", "key_dedup", "department_valid", "required_present", "published")
LEAVES = ("exact_duplicate", "duplicate_key", "invalid_department", "missing_required")


def test_funnel_equals_fate_counts(spark, odd_dir):
    fates = Counter(r["fate"] for r in loading.row_fate(spark, odd_dir).collect())
    left = [sum(fates.values())]
    for leave in LEAVES:
        left.append(left[-1] - fates[leave])
    left.append(fates["published"])
    funnel = {r["stage"]: (r["position"], r["rows"]) for r in loading.cleaning_funnel(spark, odd_dir).collect()}
    assert funnel == {s: (i + 1, n) for i, (s, n) in enumerate(zip(STAGES, left))}


def test_published_fates_equal_staging_employees(spark, small_dir):
    published = sum(1 for r in loading.row_fate(spark, small_dir).collect() if r["fate"] == "published")
    assert published == loading.staging_employees(spark, small_dir).count()


def test_rules_parse_each_number_at_most_twice(spark, odd_dir):
    """Counting published rows filters on the broken rules, which name a number up to ten times."""
    feed = spark.read.parquet(os.path.join(odd_dir, "hr_feed.parquet"))
    plan = winners(typed_rows(clean_records(feed))).groupBy().count()._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("RLIKE") <= 10
