"""The mixture of sources against its targets."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tablewright.llm.mixing import mix_documents, mixing_plan


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight, with the excess over three times a source's size handed on until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        shares = {s: 3 * sizes[s] if s in full else rest * weight[s] / total for s in order}
        over = {s for s in order if s not in full and shares[s] > 3 * sizes[s]}
        if not over:
            return shares
        full |= over


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), None if i % 11 == 0 else f"s{min(4, i % 13)}") for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(7)
    plan = mixing_plan(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += words(text)
    targets = plain_targets(sizes)
    taken = Counter()
    for r in plan:
        assert (r["size"], r["source_size"]) == (words(rows[r["id"]][1]), sizes[r["source"]])
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["times"] <= 3
        taken[r["source"]] += r["size"] * r["times"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 180
    assert sorted(plan) == sorted(mixing_plan(docs.repartition(3)).collect())


def test_odd_rows(odd_docs):
    plan = mixing_plan(odd_docs).collect()
    assert len(plan) == odd_docs.count()
    assert all(r["times"] == 0 for r in plan if r["size"] == 0)
    mixed = mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(words(r["text"]) for r in mixed.collect()) == sum(r["size"] * r["times"] for r in plan)
    assert mixing_plan(odd_docs.limit(0)).count() == mix_documents(odd_docs.limit(0)).count() == 0
