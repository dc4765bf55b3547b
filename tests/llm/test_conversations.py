"""Repairs equal those of an exhaustive search; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tablewright.llm.conversations import conversation_report, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, rows string, chunk int"


def _plain(rows: list[tuple]) -> tuple:
    """Searches edit by edit, cheapest and alphabetically first, until the roles are right."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        last = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, i, made = heapq.heappop(heap)
        roles = "".join(r[0] for r, _ in made)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        state = (i, roles[-1:])
        if state in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, edits + "I", i, (*made, (role, ""))))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, made))
            if faults[i] in ("", "truncated"):
                more = cost + (faults[i] == "truncated")
                heapq.heappush(heap, (more, edits + "K", i + 1, (*made, (role or " ", text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, edits + "R", i + 1, (*made, (other, text))))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = "".join((role or " ")[0] for _, role, _ in rows)
    illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1))
    text = "\n".join(f"{r}:{t}" for r, t in made)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def damaged() -> dict[int, list[tuple]]:
    rng = random.Random(5)
    texts = ["Made up.", "Made up!", "cut off", "", " \n", None, "Ünï?  ", "One more.", "And another.", "Yet one.", "x" * 200 + "."]
    talks = {}
    for conv in range(300):
        n = rng.choice([1, 2, 3, 5, 8, 13]) if conv else 90
        roles = [rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[i % 2] for i in range(n)]
        talks[conv] = [(None if rng.random() < 0.05 else i + (i > 4), rng.choice(["system", None]) if rng.random() < 0.08 else r, rng.choice(texts) if rng.random() < 0.5 else f"Text {i}.") for i, r in enumerate(roles)]
        talks[conv] += rng.sample(talks[conv], 1) if rng.random() < 0.2 else []
    return talks


@pytest.mark.parametrize("rows_a_chunk", [4096, 3])
def test_equals_an_exhaustive_search(spark, damaged, rows_a_chunk):
    rows = [(conv, *row, "own", 1) for conv, talk in damaged.items() for row in talk]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in (*damaged, -1)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_report(spark.createDataFrame(rows, SCHEMA).repartition(4), ids, chunk_rows=rows_a_chunk).collect()}
    assert found.pop(-1) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, talk in damaged.items():
        assert found[conv] == _plain(talk), (conv, talk)


def test_repaired_rows_alternate(spark, damaged):
    rows = [(conv, *row, "own", 1) for conv, talk in damaged.items() for row in talk]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "chunk", "place").collect()
    roles: dict[int, str] = {}
    for r in found:
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", x) for x in roles.values())


def test_empty_table(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
