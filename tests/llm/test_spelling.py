"""Near words equal those of a comparison of all pairs; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tablewright.llm.spelling import frequent_words, one_letter_apart, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _plain(words: dict[str, int]) -> set[tuple]:
    form, out = {}, {}
    for w, n in words.items():
        near = [x for x in words if _near(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best is not None and words[best] >= 5 * n else None
        out[w] = len(near)
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, out[w], words.get(form[w])))
    return rows


def _vocabulary(seed: int, size: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {}
    for _ in range(size):
        word = "".join(rng.choices(["en", "th", "a", "ß", "é", "on", "t"], k=rng.randint(3, 7)))
        words[word] = rng.choice([5, 6, 30, 31, 400, 400, 9000])
    for n in (31, 32, 33, 63, 64, 300, 301):
        words["x" * n] = n
    return words


def test_equals_a_comparison_of_all_pairs(spark):
    for seed, size in ((1, 900), (2, 3)):
        words = _vocabulary(seed, size)
        rows = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(3)).collect()
        assert len(rows) == len(words) and set(map(tuple, rows)) == _plain(words)


def test_deeper_subtrees_find_the_same(spark, monkeypatch):
    words = _vocabulary(3, 500)
    monkeypatch.setattr("tablewright.llm.spelling.SUBTREE_WORDS", 20)
    rows = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert len(rows) == len(words) and set(map(tuple, rows)) == _plain(words)


def test_words_of_texts(spark, odd_docs, odd_texts):
    counts = Counter()
    for text in odd_texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    rows = frequent_words(odd_docs, least_letters=4, least_count=2).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_one_letter_apart_on_padded_rows():
    cases = [("abc", "abc", False), ("abc", "abd", True), ("abc", "abcd", True), ("aab", "ab", True), ("abc", "bc", True), ("abc", "cba", False), ("abcd", "bcd", True), ("ab", "abcd", False), ("acbd", "abd", True)]
    pad = lambda i: np.array([np.frombuffer(c[i].ljust(6, "\0").encode(), np.uint8) for c in cases])
    size = lambda i: np.array([len(c[i]) for c in cases])
    assert one_letter_apart(pad(0), pad(1), size(0), size(1)).tolist() == [c[2] for c in cases]
