"""Secrets in whole texts: known forms, and values that are hard to guess.

Three patterns find assigned secrets, cloud access keys and long hexadecimal
runs. Beyond them, a value that follows a credential word is judged by how
many guesses an attacker would need: the cheapest way to write it as a row of
common words, dates, repeats, keyboard walks and freely guessed characters,
found by dynamic programming. Placeholders are cheap; real secrets are not.
URLs, variables and calls are made of names, and count as secrets only if one
of these is hard to guess by itself.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tokens import default_vocabulary

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

#: A credential word, the kind of an authorization header, and the value assigned.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key|authorization)["']?\x20*(?::|=|\x20is\x20)\x20*"""
    r"""(?:["']?(?:bearer|basic)\x20+)?(?:"([^"\s]{6,}+)"|'([^'\s]{6,}+)'|([^\s"'<>]{6,}+))""",
    re.IGNORECASE | re.ASCII,
)
#: URLs, variables such as ${NAME} and {{name}}, and calls or look-ups such as os.getenv(name).
NAMES = re.compile(r"[a-z][a-z0-9+.-]*://.*|\$?\{+[^{}]*\}+|[a-z_]\w*(?:\.\w+)*[\[(][^\[\]()]*[\])]*", re.IGNORECASE | re.ASCII)
#: Powers of ten of the guesses that make a value a secret.
LEAST_GUESSES = 9.0

#: Words that people build passwords and placeholders from, commonest first.
COMMON_WORDS = (
    "password pass admin welcome letmein login user test guest root secret token changeme default example sample your here "
    "my the love monkey dragon master hello shadow sunshine princess football baseball soccer hockey superman batman star "
    "summer winter spring autumn monday tuesday wednesday thursday friday saturday sunday january february march april may "
    "june july august september october november december blue red green black white orange purple silver gold angel baby "
    "computer internet server database system manager account access demo temp none null true false value string enter insert "
    "replace placeholder xxx key api private public new old city home house happy lucky money freedom flower cookie coffee"
).split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)?\d\d")
DATE_GUESSES = log10(365 * 120)
#: An unlisted run of letters may be a word of some language. It costs this, and more for each pair of letters, the rarer the pair.
UNLISTED_WORD = 3.0
#: For each letter from a to z, how rare each letter is after it in words of several European languages, in thirds of a power of ten.
LETTER_PAIRS = (
    "84448656485342948343556857 35872988379377389346389969 39593993394499298463499968 38751767279567389448466957 46435657588443657234656567 "
    "39993389299398399364399969 39982953399474499346399969 27872898299666299464496959 46344558997442358433849796 27962979477797277769279999 "
    "37971796297485479535497959 37752778297369379854469939 24792899299847339859499969 38433527486785488832668968 65457657586332449344355768 "
    "39882994399389349254499979 69999999599799997999099999 36552757396655369534567958 48483784396557447832496968 38692894299578389344497957 "
    "44454659487342749333979788 29991999299899399799799979 27662794297574379547899969 39393795299979527992597769 35453767398444349424586986 "
    "38761895399587478686496944"
).split()
#: Pairs this frequent are no sign of chance, and cost the least.
USUAL_PAIR, LEAST_PAIR = 2.5, 0.5
#: Words, dates and walks are looked for up to this length; repeats have any length.
LONGEST_SPAN = 20


@lru_cache(maxsize=1)
def _ranks() -> dict[str, float]:
    """log10 of the guesses for each known word: the common ones, then those of the tokenizer's vocabulary, commonest first."""
    with open(default_vocabulary(), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    whole = (word.removesuffix("</w>") for word in sorted(vocabulary, key=vocabulary.get) if word.endswith("</w>"))
    words = [*COMMON_WORDS, *(word for word in whole if len(word) > 3 and word.isalpha())]
    return {word: log10(2 + rank) for rank, word in reversed(list(enumerate(words)))}


@lru_cache(maxsize=4096)
def _pair_cost(a: str, b: str) -> float:
    """log10 of the guesses that letter ``b`` adds after ``a``. Accents don't count; letters of other alphabets cost little."""
    x, y = (ord(unicodedata.normalize("NFKD", c)[0].lower()[0]) - ord("a") for c in (a, b))
    rare = int(LETTER_PAIRS[x][y]) - USUAL_PAIR if 0 <= x < 26 and 0 <= y < 26 else 0
    return max(LEAST_PAIR, rare) / 3


def _span_cost(value: str, start: int, end: int) -> float:
    """log10 of the guesses for one span as a listed word, date or keyboard walk; infinite if it is none."""
    part = value[start:end]
    low = part.lower()
    cost = _ranks().get(low, float("inf"))
    if part != low:
        cost += log10(2)
    if len(part) >= 3:
        if any(low in row or low[::-1] in row for row in KEYBOARD_ROWS):
            cost = min(cost, log10(80 * len(part)))
    if DATE.fullmatch(part):
        cost = min(cost, DATE_GUESSES)
    return cost


def guess_cost(value: str, enough: float = float("inf")) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes.

    Stops where no segmentation can stay below ``enough``, and then returns
    some figure that isn't below it.
    """
    best, pairs = [0.0], [0.0]
    letters = same = 0  # where the current run of letters, and of one character, began
    for end in range(1, len(value) + 1):
        last = value[end - 1]
        if end > 1 and last != value[end - 2]:
            same = end - 1
        if not last.isalpha():
            letters = end
        pairs.append(pairs[-1] + (_pair_cost(value[end - 2], last) if end - 1 > letters else 0))
        free = 1.0 if last.isdigit() else log10(26) if last.isascii() and last.isalpha() else log10(33)
        first = max(0, end - LONGEST_SPAN)
        options = [best[end - 1] + free]
        options += [best[start] + _span_cost(value, start, end) for start in range(first, end - 1)]
        options += [best[start] + UNLISTED_WORD + pairs[end] - pairs[start + 1] for start in range(max(first, letters), end - 2)]
        # One repeat is cheaper than two, so it begins where the run does or where a span from before the run ends.
        options += [best[start] + log10(95 * (end - start)) for start in range(same, min(same + LONGEST_SPAN, end - 2))]
        best.append(min(options))
        # Every segmentation has a border among the last places, or a repeat across them that costs more than the last.
        if end >= LONGEST_SPAN and min(best[-LONGEST_SPAN:]) >= enough:
            return best[-1]
    return best[-1]


def value_cost(value: str, enough: float = float("inf")) -> float:
    """``guess_cost`` of an assigned value; of the hardest name in it if it is a URL, a variable or a call."""
    if NAMES.fullmatch(value):
        return max((guess_cost(name, enough) for name in re.split(r"[\W_]+", value)), default=0.0)
    return guess_cost(value, enough)


def find_secrets(text: str | None, least_guesses: float = LEAST_GUESSES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(span[1:] for span in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for match in CONTEXT.finditer(text):
        group = next(i for i in (1, 2, 3) if match[i] is not None)
        start, end = match.span(group)
        if not NAMES.fullmatch(match[group]):
            end = start + len(match[group].rstrip(".,;:!?)"))
        before = bisect_right(starts, start)
        if before and reach[before - 1] >= end:  # a span of a known form holds all of it
            continue
        if value_cost(text[start:end], least_guesses) >= least_guesses:
            found.append(("guess", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame, least_guesses: float = LEAST_GUESSES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans: array of kind, start, end) of every document.

    Null and empty texts have no spans. Repeated rows each get a row; an empty
    table gives none. Other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(t.as_py(), least_guesses)] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(scanned, f"id {kind}, spans array<struct<kind string, start bigint, end bigint>>").withColumnRenamed("id", id_col)


def written_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def spans_digest(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(written_spans(spans).encode()).hexdigest()
