"""SimHash fingerprints and groups against plain comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tablewright.operators.graph import connected_components
from tablewright.llm.simhash import BLOCK, drop_near_copies, near_fingerprints, search_keys, simhash_components, text_fingerprint


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], links) -> dict[int, int]:
    """The smallest member of each node's group."""
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprints_equal_plain_ones(odd_texts):
    for text in odd_texts[:80]:
        assert text_fingerprint(text) == plain_fingerprint(text)


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    other = base.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 3000, dtype=np.uint64)
    keys = [set(zip(*(x.tolist() for x in search_keys(p)), strict=True)) for p in (base, other)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_components_equal_all_pairs(spark, odd_docs):
    rows = [(r["doc_id"], text_fingerprint(r["text"])) for r in odd_docs.collect()]
    near = [(a, b) for a, x in enumerate(rows) for b, y in enumerate(rows) if a < b and (x[1] ^ y[1]).bit_count() <= 4]
    root = groups(list(range(len(rows))), near)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root[i]] = min(doc_id, least.get(root[i], doc_id))
    expected = sorted((str(d), f"{fp:016x}", str(least.get(root[i]))) for i, (d, fp) in enumerate(rows))
    found = simhash_components(odd_docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in found) == expected
    kept = drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({root[i] for i in range(len(rows))})


def test_a_large_bucket_is_compared_in_blocks(spark):
    """Fingerprints that all share their first bits, more than a block of them, and one chain of near ones."""
    rng = random.Random(5)
    prints = list({rng.getrandbits(18) << 46 for _ in range(BLOCK + 3000)})
    links = near_fingerprints(spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fp bigint"))
    roots = connected_components(links)
    assert roots.count() == len(prints)
    assert roots.select("root").distinct().count() == 1


def test_fingerprints_that_differ_in_the_top_bit_are_linked(spark):
    """Pairs that differ in bit 63 and up to three others, alone and in a bucket of many fingerprints."""
    rng = random.Random(6)
    pairs = []
    for i in range(200):
        a = rng.getrandbits(64) if i < 160 else rng.getrandbits(18) << 46
        pairs.append((a, a ^ 1 << 63 ^ sum(1 << b for b in rng.sample(range(63), i % 4))))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    prints = {signed(p) for pair in pairs for p in pair}
    roots = {r["node"]: r["root"] for r in connected_components(near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp bigint"))).collect()}
    assert all(signed(a) in roots and roots[signed(a)] == roots.get(signed(b)) for a, b in pairs)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 200)] + [(500, i) for i in range(501, 700)] + [(7, 7), (8, None)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    sizes: dict[int, set[int]] = {}
    for row in found:
        sizes.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(sorted, sizes.values())) == [list(range(100, 201)), list(range(500, 700))]


def test_empty_table(odd_docs):
    assert simhash_components(odd_docs.limit(0)).count() == 0
    assert drop_near_copies(odd_docs.limit(0)).count() == 0
