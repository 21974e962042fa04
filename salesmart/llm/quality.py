"""Judge documents by many weak rules instead of demanding that all pass.

Each rule votes that a document is bad, or abstains. Expectation-maximisation
over how often the rules agree estimates, without labels, how often each rule
votes on good and on bad documents and how common good documents are. A document
is kept when its posterior probability of being good is high enough.

The measures are row-local DataFrame expressions. Documents are reduced to
their vote patterns (at most 2 to the number of rules) before the driver
sees them, so estimation costs the same at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import WORD, text_of

SYMBOL = r"[#*$%&|<>]"

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_ends",
)


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """When each rule votes that a measured document is bad; otherwise it abstains.

    Every kind of junk has two rules or more, because the estimate trusts
    rules that agree.
    """
    symbols, repeats = _ratio("n_symbols", "n_words"), _ratio("n_repeat_words", "n_words")
    return {
        "symbols_per_word": symbols > 0.1,
        "symbol_share": _ratio("n_symbols", "word_chars") > 0.03,
        "capitals": _ratio("n_upper", "word_chars") > 0.3,
        "exclamations": _ratio("n_ends", "n_words") > 0.1,
        "repeated_words": repeats > 0.3,
        "repeated_lines": _ratio("n_dup_lines", "n_lines") > 0.2,
        "short_words": _ratio("word_chars", "n_words") < 2,
        "long_words": _ratio("word_chars", "n_words") > 12,
    }


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the :data:`MEASURES`, all longs, counted over the whole text.

    ``n_words`` white-space separated words; ``word_chars`` their code
    points; ``n_symbols`` characters of ``#*$%&|<>``; ``n_lines`` lines with a
    word; ``n_dup_lines`` those equal to an earlier one; ``n_repeat_words``
    words inside a three-word window that occurs twice or more in the text;
    ``n_upper`` ASCII capitals; ``n_ends`` exclamation marks. NULL text has
    none of anything. Columns of these names are replaced.
    """
    own = [c for c in documents.columns if c not in MEASURES]
    text = text_of()
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    cut = documents.select(
        *own,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        lines.alias("_lines"),
    )
    windows = F.transform(
        "_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    )
    cut = cut.withColumn("_windows", F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    # Only a text with a repeated window needs its windows sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    cut = cut.withColumn("_sorted", F.when(repeats, pairs))
    twice = F.filter(
        "_sorted",
        lambda e, i: (e["h"].eqNullSafe(F.get("_sorted", i - 1)["h"]))
        | (e["h"].eqNullSafe(F.get("_sorted", i + 1)["h"])),
    )
    cut = cut.withColumn("_starts", F.sort_array(F.transform(twice, lambda e: e["i"])))
    covered = F.transform(
        "_starts",
        lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3))),
    )
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(total, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_upper": F.regexp_count(text, F.lit("[A-Z]")),
        "n_ends": F.regexp_count(text, F.lit("!")),
    }
    return cut.select(*own, *[c.cast("long").alias(n) for n, c in values.items()])


def estimate_rules(
    measured: DataFrame, rounds: int = 100
) -> tuple[float, dict[str, tuple[float, float]]]:
    """Log-odds of a good document before any vote, and for each rule the
    log-odds added by its vote and by its silence.

    Starts from four good documents in five and rules that vote on three bad
    documents in ten and on one good one in a hundred. A table without rows
    keeps that start.
    """
    names = list(rules())
    votes = measured.select(*[c.alias(n) for n, c in rules().items()]).groupBy(*names).count()
    patterns = [({n: bool(r[n]) for n in names}, r["count"]) for r in votes.collect()]
    total = sum(count for _, count in patterns)

    def log_odds(on_good: float, on_bad: float) -> tuple[float, float]:
        return math.log(on_good / on_bad), math.log((1 - on_good) / (1 - on_bad))

    prior, weights = math.log(4), {n: log_odds(0.01, 0.3) for n in names}
    for _ in range(rounds if total else 0):
        # One document in a thousand is assumed beforehand, so no rate is 0.
        n_good, n_bad = 0.0008 * total, 0.0002 * total
        good, bad = {n: n_good * 0.01 for n in names}, {n: n_bad * 0.3 for n in names}
        for voted, count in patterns:
            z = prior + sum(weights[n][0 if voted[n] else 1] for n in names)
            p = 1 / (1 + math.exp(-z))
            n_good, n_bad = n_good + p * count, n_bad + (1 - p) * count
            for n in names:
                good[n] += p * count * voted[n]
                bad[n] += (1 - p) * count * voted[n]
        prior = math.log(n_good / n_bad)
        weights = {n: log_odds(good[n] / n_good, bad[n] / n_bad) for n in names}
    return prior, weights


def with_verdict(
    measured: DataFrame,
    estimate: tuple[float, dict[str, tuple[float, float]]],
    least_quality: float = 0.5,
    least_words: int = 50,
) -> DataFrame:
    """Add ``quality`` (posterior probability of a good document),
    ``base_failed`` (under ``least_words`` words, or over half of them in
    repeated windows) and ``kept``."""
    prior, weights = estimate
    score = F.lit(prior)
    for name, votes_bad in rules().items():
        score = score + F.when(votes_bad, weights[name][0]).otherwise(weights[name][1])
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    return (
        measured.withColumn("quality", 1 / (1 + F.exp(-score)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= least_quality))
    )
