"""Shards balance, keep equal texts together and number their rows without gaps."""

from __future__ import annotations

from collections import defaultdict

from tablewright.llm.sharding import GROUP_TOLERANCE, TOLERANCE, find_boundaries, shard_documents


def _size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def test_every_row_gets_one_gapless_slot(odd_docs, odd_texts):
    rows = shard_documents(odd_docs, 4).collect()
    assert sorted(_size(r.text) for r in rows) == sorted(map(_size, odd_texts))
    assert set(odd_docs.columns) < set(rows[0].asDict())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= {0, 1, 2, 3}
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_shards_balance_and_keep_equal_texts(spark):
    texts = [f"text {i} " + "x" * (i * 7919 % 300) for i in range(6000)] + ["a repeated text"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(7)
    rows = shard_documents(docs).collect()
    bytes_of = defaultdict(int)
    for r in rows:
        bytes_of[r.shard] += _size(r.text)
    share = sum(map(_size, texts)) / 8
    assert all(abs(size - share) <= 2 * TOLERANCE * share + 310 for size in bytes_of.values())
    assert len({r.shard for r in rows if r.text == "a repeated text"}) == 1
    again = shard_documents(docs.repartition(3)).select("doc_id", "shard", "slot").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.shard, r.slot) for r in rows)


def test_a_text_of_most_rows_is_spread(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 3 = 0, string(id), 'the same words again and again') text", "1 shard", "'x' Slot")
    rows = shard_documents(docs).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "shard", "slot"}
    size = defaultdict(int)
    for r in rows:
        size[r.shard] += _size(r.text)
    share = sum(size.values()) / 8
    assert len(size) == 8 and max(abs(x - share) for x in size.values()) <= 2 * GROUP_TOLERANCE * share


def test_boundaries_equal_those_of_a_full_sort(spark):
    rows = [(i * 2654435761 % (1 << 61), i, i % 50 + 1) for i in range(3000)]
    found, total = find_boundaries(spark.createDataFrame(rows, "text_key bigint, row_key bigint, size bigint"), 5)
    assert total == sum(r[2] for r in rows)
    for i, boundary in enumerate(found, 1):
        below = sum(r[2] for r in rows if r[:2] < boundary)
        assert abs(below - total * i / 5) <= max(TOLERANCE * total / 5, 25)


def test_empty_and_tiny_tables(spark):
    schema = "doc_id bigint, text string"
    assert shard_documents(spark.createDataFrame([], schema)).collect() == []
    rows = shard_documents(spark.createDataFrame([(1, None), (1, None), (None, "")], schema)).collect()
    assert len(rows) == 3
