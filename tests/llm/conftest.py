"""Small documents with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, __row string, id string"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and many-alphabet texts, and near copies."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(400)]
    texts: list[str | None] = [None, "", "  \n\t ", "one", "one two", "Ünï ﬁn İstanbul ΣΑΣ. don't it's we'll—yes, no..", "x" * 3000, "a b　c <|endoftext|> d"]
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(5, 300))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 2)):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near) + rng.choice(["", ".", "\nAnd a line."]))
    texts += [texts[20]] * 30 + [" ".join(rng.choices(words, k=20_000))]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents: some ids and sources are null, and columns carry names that operators use inside."""
    rows = [
        (None if i == 9 else i, t, ["en", "de", None][i % 3], None if i % 7 == 0 else f"s{i % 3 * (i % 2)}", len(t or ""), "own", "mine")
        for i, t in enumerate(odd_texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
