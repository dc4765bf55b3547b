"""The training-data jobs over whole stored tables with odd rows, beside plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from test_simhash import groups, plain_fingerprint
from test_tokens import plain_ids

from tablewright.llm import jobs

KNOWN_SECRETS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST_LENGTH = {"assign": 12, "access": 18, "hex": 16}


@pytest.fixture(scope="module")
def texts(spark, odd_dir) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, np.ndarray]:
    return {i: np.array([*plain_ids(t), 1], "<u4") for i, t in texts.items()}


def _by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_copies(spark, odd_dir, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    keys, marks = list(prints), np.array(list(prints.values()), np.uint64)
    links = [(keys[a], keys[b]) for a in range(len(keys)) for b in np.flatnonzero(np.bitwise_count(marks ^ marks[a]) <= 4)]
    found = _by_id(jobs.document_copies(spark, odd_dir))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", c) for i, c in groups(keys, links).items()}


def test_token_files(spark, odd_dir, ids):
    found, start = _by_id(jobs.token_file_index(spark, odd_dir)), 0
    assert found.keys() == ids.keys()
    for i in sorted(ids):
        assert tuple(found[i])[1:4] == (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])


def _check_sequences(rows, ids: dict[int, np.ndarray], limit: int = 4096) -> None:
    """Every document is there whole, cut only where it is too long, and sequences have no gaps."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for i, found in pieces.items():
        wanted = [(n, at, len(part), zlib.crc32(part.tobytes())) for n, at in enumerate(range(0, len(ids[i]), limit)) for part in [ids[i][at : at + limit]]]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == wanted
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= limit


def test_sequences(spark, odd_dir, ids):
    _check_sequences(jobs.training_sequences(spark, odd_dir).collect(), ids)


def test_quality_scores(spark, odd_dir, texts):
    found = _by_id(jobs.document_quality(spark, odd_dir))
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)


def test_secrets_of_known_form(spark, odd_dir, texts):
    found = _by_id(jobs.document_secrets(spark, odd_dir))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = []
        for place, (kind, pattern) in enumerate(KNOWN_SECRETS.items()):
            hits = [m for m in pattern.finditer(text or "") if len(m[m.lastindex or 0]) >= LEAST_LENGTH[kind]]
            assert found[i][f"n_{kind}"] == len(hits)
            spans += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        known = ",".join(s for *_, s in sorted(spans))
        assert found[i]["base_sha256"] == hashlib.sha256(known.encode()).hexdigest()
        assert set(filter(None, known.split(","))) <= set(found[i]["spans"].split(","))


def test_shards(spark, odd_dir, texts):
    found, slots = _by_id(jobs.document_shards(spark, odd_dir)), defaultdict(list)
    for i, text in texts.items():
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[found[i]["shard"]].append(found[i]["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_vectors(spark, odd_dir):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    sound = [i for i, x in rows.items() if x and None not in x and np.isfinite(x).all() and np.any(x)]
    units = np.array([rows[i] for i in sound], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    links = [(sound[a], sound[b]) for a, b in np.argwhere(near)]
    counts = dict(zip(sound, near.sum(1) - 1, strict=True))
    wanted = {i: (counts.get(i, 0), c, i == c) for i, c in groups(list(rows), links).items()}
    assert {i: tuple(r)[1:] for i, r in _by_id(jobs.vector_copies(spark, odd_dir), "vec_id").items()} == wanted


def test_pages(spark, odd_dir):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    found = _by_id(jobs.page_texts(spark, odd_dir), "page_id")
    assert {i: r["url"] for i, r in found.items()} == urls
    assert all(r["n_chars"] == len(r["text"]) and r["text"] == r["text"].strip() for r in found.values())


def test_pipeline(spark, odd_dir, texts):
    """Every stage works on what the one before it kept, and the sequences hold what the mixture took."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, odd_dir).checkpoint()
        assert result.columns == docs.columns
        kept.append([(r["doc_id"], r["text"]) for r in result.collect()])
        docs = result
    good, lines, unique, mixed = kept
    verdicts = _by_id(jobs.document_verdicts(spark, odd_dir))
    assert dict(good) == {i: t for i, t in texts.items() if verdicts[i]["kept"]}
    assert dict(lines).keys() == dict(good).keys()
    assert len(unique) == len({plain_fingerprint(t) for _, t in unique}) and set(unique) <= set(lines)
    assert set(mixed) <= set(unique)
    tokens = sum(len(plain_ids(t)) + 1 for _, t in mixed)
    assert corpus_pipeline.run(spark, odd_dir).agg({"length": "sum"}).first()[0] == tokens
