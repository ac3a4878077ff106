"""Quality rules whose cutoffs are chosen under a guaranteed limit on false rejection.

Each rule rejects texts above a cutoff of one ratio. For every stratum
(language) and every candidate cutoff, labelled good documents that the cutoff
would reject are counted, and an exact binomial test decides whether the share
among all good documents is below the limit. The strictest proven cutoff is
used; without one the rule rejects nothing in that stratum. The significance
level is divided by the number of tests.

Everything here is DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmatrix.llm.tables import saved

#: Candidate cutoffs of each rule, strictest first. A text is rejected if its ratio is above the cutoff.
RULES = {
    "symbols_per_word": [0.25, 0.5, 1.0, 2.0, 4.0],
    "capital_words": [0.3, 0.5, 0.7, 0.9],
    "repeated_words": [0.2, 0.3, 0.4, 0.5, 0.7],
    "repeated_lines": [0.2, 0.3, 0.5, 0.7],
    "letters_per_word": [12.0, 16.0, 24.0, 40.0],
}
WORD, SPACE = r"[^ \t-\r]+", r"[ \t-\r]+"
#: Up to this many different repeated windows are looked up one by one; more are found by sorting.
FEW_REPEATS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Words in three-word windows with these sorted starts, each word once."""
    steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda a, b: a + b)


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that the text has twice or more."""

    def from_windows(windows: Column) -> Column:
        def found(repeats: Column) -> Column:
            looked_up = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(repeats, h), i)), lambda i: i.isNotNull())
            pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            by_sorting = _let(pairs, lambda s: F.sort_array(F.transform(F.filter(
                s, lambda e, i: e["h"].eqNullSafe(F.get(s, i - 1)["h"]) | e["h"].eqNullSafe(F.get(s, i + 1)["h"])), lambda e: e["i"])))
            return (F.when(F.size(repeats) == 0, 0)
                    .when(F.size(repeats) <= FEW_REPEATS, _let(looked_up, _covered))
                    .otherwise(_let(by_sorting, _covered)))

        return _let(F.sort_array(windows), lambda s: _let(
            F.array_distinct(F.filter(s, lambda h, i: h.eqNullSafe(F.get(s, i - 1)))), found))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _let(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))), from_windows)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, replacing its column.

    n_words (runs without white space), word_chars (code points in them),
    n_symbols (# * $ % & | < >), n_marks (runs of symbols and exclamation marks),
    n_capitals (words with two capital letters in a row), n_lines (lines with a
    word), n_dup_lines (lines equal to an earlier one) and n_repeat_words. A null
    text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = _let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words")))
    lines = _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return (docs.withColumns({
        "_words": words, "_lines": lines,
        "word_chars": without(SPACE).cast("long"),
        "n_symbols": (F.length(text) - without(r"[#*$%&|<>]+")).cast("long"),
        "n_marks": F.regexp_count(text, F.lit(r"[#*$%&|<>!]+")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"[A-Z]{2,}")).cast("long"),
    }).select(*[c for c in docs.columns if c != "text"], "_words.*", "_lines.*", "word_chars", "n_symbols", "n_marks", "n_capitals"))


def ratios() -> dict[str, Column]:
    """The ratio that each rule looks at, from the measures of a text."""
    per_word = lambda name: F.coalesce(F.try_divide(name, "n_words"), F.lit(0.0))
    return {
        "symbols_per_word": per_word("n_marks"),
        "capital_words": per_word("n_capitals"),
        "repeated_words": per_word("n_repeat_words"),
        "repeated_lines": F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)),
        "letters_per_word": per_word("word_chars"),
    }


def binomial_tail(rejected: Column, good: Column, rate: float) -> Column:
    """Probability of at most ``rejected`` among ``good`` if each is rejected with probability ``rate``."""
    odds = F.log(F.lit(rate / (1 - rate)))
    first = good * F.log(F.lit(1 - rate))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((good - i + 1) / i) + odds
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(first.alias("term"), F.exp(first).alias("total")), add, lambda s: s["total"])


def proven_cutoffs(good: DataFrame, stratum: str, limit: float, error: float, rules: dict[str, list[float]] = RULES) -> DataFrame:
    """The strictest proven cutoff of each rule by stratum, null where none is proven.

    ``good`` has the measures of labelled good documents. In each stratum all
    rules together reject at most the share ``limit`` of good documents; that
    this fails anywhere has at most the probability ``error``.
    """
    of = ratios()
    counts = [F.count_if(of[rule] > cut).alias(f"{rule}_{i}") for rule, cuts in rules.items() for i, cut in enumerate(cuts)]
    counted = saved(good.groupBy(stratum).agg(F.count("*").alias("good"), *counts), "quality-counts")
    tests = max(1, counted.count()) * len(counts)
    rate = limit / len(rules)

    def strictest(rule: str) -> Column:
        passed = lambda i: ((F.col(f"{rule}_{i}") < F.col("good") * rate)
                            & (binomial_tail(F.col(f"{rule}_{i}"), F.col("good"), rate) <= error / tests))
        return F.coalesce(*[F.when(passed(i), F.lit(float(cut))) for i, cut in enumerate(rules[rule])]).alias(rule)

    return counted.select(F.col(stratum).alias("of"), *map(strictest, rules))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    ``docs`` needs doc_id, text and the stratum column; ``labels`` has doc_id and
    quality (1 is good). Returns one row per input row: the columns of
    text_measures, base_failed (fewer than 50 words, or more than half of them
    repeated) and kept (false if base_failed or if a ratio is above its proven
    cutoff). Null strata are a stratum. Documents labelled more than once count
    by their best label.
    """
    measured = saved(text_measures(docs.select("doc_id", stratum, "text")), "quality-measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = saved(proven_cutoffs(measured.join(good, "doc_id", "left_semi"), stratum, limit, error), "quality-cutoffs")
    above = reduce(lambda a, b: a | b, [F.coalesce(ratio > cutoffs[rule], F.lit(False)) for rule, ratio in ratios().items()])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("of")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~above)
            .select(*measured.columns, "base_failed", "kept"))
