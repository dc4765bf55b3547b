"""Token ids of whole texts, with a bounded memory of encoded words per Python worker.

Tokenizers that drop white space encode each word on its own, so a text's ids
are the ids of its words, joined. Words repeat far more than texts do.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
#: What the last token of a word ends with.
WORD_END = "</w>"
#: What special tokens begin with.
SPECIAL = "<|"
WORDS_AT_ONCE = 10_000
#: Beyond this many words, only those of the latest batch are remembered.
CACHED_WORDS = 400_000


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _offsets(values: pa.Array) -> np.ndarray:
    """Where each value of a new array begins in its data, and where the last one ends."""
    return np.cumsum(np.r_[0, pc.binary_length(values).to_numpy(zero_copy_only=False)]).astype(np.int64)


def _cut(kind: pa.DataType, offsets: np.ndarray, data: pa.Buffer | None) -> pa.Array:
    """The stretches of ``data`` between one offset and the next."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), data or pa.py_buffer(b"")])


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does with whole texts.

    For vocabularies that lower-case text, never let a token cross white space,
    keep punctuation apart from letters and mark the tokens that end a word.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _ids_of_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` and how many each has."""
        each = [e.ids for e in self._tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(each), "<u4"), np.fromiter(map(len, each), np.int64, len(each))

    def _ids_of_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone, which go in as one text, cut again where a word's last token ends."""
        text = " ".join(words.to_pylist())
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        # A letter that the tokenizer's normal form takes apart ends a word early.
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._ids_of_each(words)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``, which differ."""
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        found, places = [(np.empty(0, "<u4"), np.empty(0, np.int64))], []
        for chosen, encode in ((letters, self._ids_of_letters), (~letters, self._ids_of_each)):
            place = np.flatnonzero(chosen)
            places.append(place)
            found += [encode(words.take(pa.array(place[i : i + WORDS_AT_ONCE]))) for i in range(0, len(place), WORDS_AT_ONCE)]
        ids, counts = map(np.concatenate, zip(*found, strict=True))
        return _cut(pa.large_binary(), 4 * np.cumsum(np.r_[0, counts]), pa.py_buffer(ids)).take(pa.array(np.argsort(np.concatenate(places))))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``, which differ; only those not seen lately are tokenized."""
        place = pc.index_in(words, value_set=self._words)
        new = words.filter(place.is_null())
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = np.arange(len(self._words), len(self._words) + len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new)])
        found = self._ids.take(pa.array(place))
        if len(self._words) > CACHED_WORDS:
            self._words, self._ids = words, found
        return found

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Punctuation that ends a word has its own tokens, so both parts are looked up apart."""
        stems = pc.ascii_rtrim(words, characters=punctuation)
        apart = pc.and_not(pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)), pc.match_substring(stems, SPECIAL))
        ends = _offsets(words)
        cuts = np.empty(2 * len(words) + 1, np.int64)
        cuts[::2] = ends
        cuts[1::2] = np.where(apart.to_numpy(zero_copy_only=False), ends[:-1] + pc.binary_length(stems).to_numpy(), ends[1:])
        parts = _cut(pa.large_string(), cuts, words.buffers()[2]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return _cut(pa.large_binary(), _offsets(ids)[::2], ids.buffers()[2])

    def encode(self, texts: pa.Array | Sequence[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text has none."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = words.flatten().dictionary_encode()
        # Special tokens are matched before lower-casing.
        different = pc.if_else(pc.match_substring(coded.dictionary, SPECIAL), coded.dictionary, pc.ascii_lower(coded.dictionary))
        ids = self._ids_of(different).take(coded.indices)
        raw = memoryview(ids.buffers()[2] or b"")
        cuts = _offsets(ids)[words.offsets.to_numpy()].tolist()
        return [bytes(raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder, loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def text_sizes(texts: pa.Array) -> list[int]:
    """Bytes of each text; none for a null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_pylist()


def slices(sizes: Sequence[int], most: int) -> list[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most`` each, so that long texts are held one at a time."""
    out, start, held = [], 0, 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most:
            out.append((start, i + 1))
            start, held = i + 1, 0
    return out + [(start, len(sizes))] * (start < len(sizes))
