"""Token ids, their files, and packed sequences."""

from __future__ import annotations

import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm.packing import best_fit, pack_documents, pack_pieces
from tablewright.llm.token_files import CHECKPOINT, Coder, read_token_files, slots_of, write_token_files
from tablewright.llm.tokens import END_OF_DOCUMENT, WordEncoder, default_vocabulary

ENCODER = WordEncoder(default_vocabulary())
TOKENIZER = Tokenizer.from_file(default_vocabulary())


def plain_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("aAbB'st.,;-! \n\t<|>", max_size=40)), max_size=4))
def test_word_by_word_equals_whole_texts(texts):
    found = [np.frombuffer(x, "<u4").tolist() for x in ENCODER.encode(texts)]
    assert found == [plain_ids(t) for t in texts]


def test_odd_texts_encode_alike(odd_texts):
    found = [np.frombuffer(x, "<u4").tolist() for x in ENCODER.encode(odd_texts)]
    assert found == [plain_ids(t) for t in odd_texts]


def test_letters_that_fall_apart_encode_alike():
    text = "plain \u0958\u0958 words क़लम İİ \uac00\u11a8 ﬁn around"
    for texts in ([text], [text.replace("\u0958", "k")], text.split()):
        found = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(default_vocabulary()).encode(texts)]
        assert found == [plain_ids(t) for t in texts]


@pytest.mark.parametrize("n", [1, 5, 255, 257, 4000, 700_000])
def test_coder_round_trip(n):
    ids = (np.random.default_rng(n).exponential(40, n).astype(np.uint32)) % 500
    coder = Coder(slots_of(np.bincount(ids, minlength=500)))
    block = coder.encode(ids) | {"n_ids": n}
    assert (coder.decode(block) == ids).all()
    last = len(block["places"]) - 1
    start = last * CHECKPOINT * block["lanes"]
    assert (coder.decode_part(block, last)[: n - start] == ids[start:]).all()
    if n > 100_000:
        assert len(block["words"]) < 1.03 * n * entropy(ids) / 8


def entropy(ids: np.ndarray) -> float:
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(share * np.log2(share)).sum())


def test_a_damaged_block_is_told():
    coder = Coder(slots_of(np.ones(9, np.int64)))
    block = coder.encode(np.arange(9, dtype=np.uint32)) | {"n_ids": 9}
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block | {"crc": block["crc"] ^ 1})


def test_files_give_back_every_document_in_order(spark, odd_docs):
    path = tempfile.mkdtemp() + "/tokens"
    write_token_files(odd_docs, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    wanted = Counter((r["doc_id"], tuple([*plain_ids(r["text"]), END_OF_DOCUMENT])) for r in odd_docs.collect())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == wanted
    assert [r["doc_id"] for r in rows] == sorted((r["doc_id"] for r in rows), key=lambda x: -1 if x is None else x)
    sizes = [len(r["ids"]) // 4 for r in rows]
    assert [r["start"] for r in rows] == [sum(sizes[:i]) for i in range(len(rows))]


def test_files_of_an_empty_table(spark, odd_docs):
    path = tempfile.mkdtemp() + "/tokens"
    write_token_files(odd_docs.limit(0), path)
    assert read_token_files(spark, path).count() == 0


def test_best_fit_fills_the_tightest_bin():
    bins, offsets = best_fit(np.array([5, 6, 4, 3, 2]), 10)
    assert bins.tolist() == [1, 0, 0, 1, 1]
    assert offsets.tolist() == [0, 0, 6, 5, 8]


def gapless(rows, capacity: int) -> int:
    """The number of sequences, each checked to be filled from 0 without gaps or overlaps."""
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_are_packed_whole(odd_docs):
    rows = pack_documents(odd_docs, capacity=256).collect()
    found: dict = {}
    for r in rows:
        found.setdefault((r["doc_id"], r["start"] + r["length"]), []).append(r)
    wanted = Counter()
    for r in odd_docs.collect():
        ids = np.array([*plain_ids(r["text"]), END_OF_DOCUMENT], "<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = ids[at : at + 256]
            wanted[r["doc_id"], piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == wanted
    total = sum(r["length"] for r in rows)
    assert gapless(rows, 256) <= 1.03 * total / 256 + 1
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_many_groups_still_fill_their_sequences(spark):
    pieces = spark.range(30_000).selectExpr("id", "1 + pmod(xxhash64(id), 700) length")
    rows = pack_pieces(pieces, 1000).collect()
    assert sorted(r["id"] for r in rows) == list(range(30_000))
    assert gapless(rows, 1000) <= 1.002 * sum(r["length"] for r in rows) / 1000 + 1


def test_pieces_that_never_fit_together(spark):
    rows = pack_pieces(spark.range(9000).selectExpr("id", "600L length"), 1000).collect()
    assert gapless(rows, 1000) == 9000
