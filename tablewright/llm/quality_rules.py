"""Quality rules whose cutoffs carry a guarantee.

A rule rejects documents whose measure exceeds a cutoff. Labelled good
documents show how many of them a cutoff would reject; an exact binomial test
tells whether that number proves the true share of good documents lost to be
below the rule's part of the allowed risk, so that all rules together keep to
it. Cutoffs are tested from the most lenient to the strictest and testing stops
at the first that fails, so that only the number of rules and strata has to be
corrected for (Bonferroni). A stratum with too few labelled documents to prove
anything rejects nothing.

Everything is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.rows import row_key
from tablewright.sources.workspace import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of the good documents of a stratum that all rules together may reject, and the chance that any cutoff breaks this.
RISK, CHANCE = 0.05, 0.05

#: Measure of each rule and its cutoffs, from lenient to strict.
RULES = {
    "symbols_per_word": (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1),
    "exclamations_per_word": (2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1),
    "repeated_share": (0.5, 0.45, 0.4, 0.35, 0.3),
    "repeated_lines_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    "word_length": (40.0, 30.0, 20.0, 15.0, 12.0, 10.0),
}


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once in the text."""

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def repeated(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    return _bound(_bound(_bound(words, windows), lambda s: _bound(F.array_sort(s), repeated)), covered)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """(id, row, stratum, counts, measures) of every document."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(stratum_col).cast("string").alias("stratum"),
        _bound(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_words(w).cast("bigint").alias("repeated"))).alias("w"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"))).alias("l"),
    )
    n = F.greatest(F.col("w.n"), F.lit(1))
    return found.select(
        "id", "row", "stratum", F.col("w.n").alias("n_words"), "word_chars", "n_symbols", F.col("l.repeated").alias("n_dup_lines"),
        F.col("w.repeated").alias("n_repeat_words"), (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("n_exclamations") / n).alias("exclamations_per_word"), (F.col("w.repeated") / n).alias("repeated_share"),
        (F.col("l.repeated") / F.greatest(F.col("l.n"), F.lit(1))).alias("repeated_lines_share"), (F.col("word_chars") / n).alias("word_length"),
    )


def _log_factorial(n: Column) -> Column:
    """Stirling's series, with small numbers looked up; right to ten digits."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(n: Column, k: Column, risk: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` trials of chance ``risk``, for k <= risk * n; terms fall off downwards from k."""
    log_top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(risk)) + (n - k) * F.log(F.lit(1 - risk))
    steps = F.sequence(F.lit(0), F.least(k, (20 * F.sqrt(n.cast("double")) + 50).cast("bigint")).cast("int"))
    odds = (1 - risk) / risk
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))

    def add(held: Column, i: Column) -> Column:
        below = held["term"] * (k - i) / (n - k + i + 1) * odds
        return F.struct(below.alias("term"), (held["sum"] + held["term"]).alias("sum"))

    return F.exp(log_top) * F.aggregate(steps, start, add, lambda held: held["sum"])


def proven_cutoffs(good: DataFrame, risk: float = RISK, chance: float = CHANCE) -> DataFrame:
    """(stratum, rule, cutoff): the strictest proven cutoff of each rule, from the measures of labelled good documents.

    Repeated rows are one trial. Each rule may use an equal part of ``risk``.
    """
    risk /= len(RULES)
    tests = [F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"), (F.col(rule) > cut).alias("over")) for rule, cuts in RULES.items() for i, cut in enumerate(cuts)]
    good = good.dropDuplicates(["id", "row"])
    counted = good.select("stratum", F.inline(F.array(*tests))).groupBy("stratum", "rule", "step", "cutoff").agg(
        F.count("*").alias("n"), F.count_if("over").alias("k")
    )
    strata = good.select("stratum").distinct().count()
    allowed = chance / (len(RULES) * max(1, strata))
    n, k = F.col("n"), F.col("k")
    proven = (k <= n * risk) & (F.when(k <= n * risk, binomial_tail(n, k, risk)) <= allowed)
    so_far = Window.partitionBy("stratum", "rule").orderBy("step")
    held = counted.withColumn("held", F.min(F.coalesce(proven, F.lit(False))).over(so_far)).where("held")
    return held.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, risk: float = RISK, chance: float = CHANCE,
    id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
) -> DataFrame:
    """(id, row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of every document.

    ``labels`` (id, quality) marks good documents with 1; an id that is also
    marked 0 isn't good. Documents of fewer than 50 words, and those of which
    more than half the words lie in repeated windows, fail without a test. A
    null text has no words. A null stratum is a stratum. Without labels only
    those base rules reject. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    known = measures(docs, id_col, text_col, stratum_col).checkpoint()
    good = labels.groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("q")).where("q = 1").select("id")
    cutoffs = proven_cutoffs(known.join(good, "id"), risk, chance)
    limits = cutoffs.groupBy(F.col("stratum").alias("__stratum")).agg(
        *[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"most_{rule}") for rule in RULES]
    )
    judged = known.join(limits, F.col("stratum").eqNullSafe(F.col("__stratum")), "left")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(F.col(rule) > F.col(f"most_{rule}"), F.lit(False))
    return judged.select(
        "id", "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~over).alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, risk: float = RISK, chance: float = CHANCE,
    id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
) -> DataFrame:
    """The rows of ``docs`` that the verdicts keep."""
    verdicts = quality_verdicts(docs, labels, risk, chance, id_col, text_col, stratum_col)
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))
    return rows.join(verdicts.where("not kept").select("row"), "row", "left_anti").select("doc.*")
