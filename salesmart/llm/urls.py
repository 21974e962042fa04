"""Decide which URLs to keep, by rules and by two character language models.

Rules decide the URLs they fit. They also label them: accepted and rejected
URLs each train a variable-order Markov model, in which a long context is
trusted the more, the more often and the less variedly it was continued. Any
other URL is judged by the difference of its length-normalised
log-likelihoods, against a threshold calibrated on all labelled URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.llm.chargrams import GramModels, codes, gram_counts, grams

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEPS = 200  # score buckets per nat, for calibration


def _witten_bell(n: Column, total: Column, kinds: Column) -> tuple[Column, Column]:
    return n / (total + kinds), kinds / (total + kinds)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else NULL. A rule fits
    its host and all subdomains, where the path starts with the rule's."""
    name = verdict = F.lit(None).cast("string")
    for what, h, p in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, what).otherwise(verdict)
    return name, verdict


def _scored(urls: DataFrame, models: GramModels) -> DataFrame:
    """Add ``score``: how much likelier per character the URL is as an accepted one."""
    allow, block = (F.get("_logs", F.lit(models.labels.index(v))) for v in ("allow", "block"))
    read = models.with_likelihoods(urls, "url", lambda url: grams(codes(url or " ", False)))
    return read.withColumn("score", (allow - block) / F.col("_size")).drop("_size", "_logs")


def _threshold(labelled: DataFrame) -> float:
    """The score that parts accepted from rejected URLs with the smallest sum
    of both error rates, from counts per score bucket."""
    step = F.least(F.greatest(F.floor(F.col("score") * STEPS), F.lit(-2000)), F.lit(2000))
    counts = labelled.groupBy(step.alias("step"), "verdict").count().toPandas()
    table = counts.pivot_table("count", "step", "verdict", "sum", 0).sort_index()
    shares = table / table.sum()
    lost = shares["allow"].cumsum().shift(fill_value=0) + 1 - shares["block"].cumsum().shift(fill_value=0)
    return float(lost.idxmin()) / STEPS


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (like ``net/``, else NULL),
    ``verdict`` (``allow`` or ``block``) and ``score`` (NULL where no models
    could be trained).

    The models learn from every URL that a rule decides. Without both
    accepted and rejected ones, undecided URLs are allowed. A NULL URL has an
    empty host and path. Columns of these names are replaced.
    """
    host, path = split_url(F.col("url"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    ruled = pages.select(*own, host.alias("host"), path.alias("path"))
    ruled = ruled.withColumns({"rule": name, "verdict": verdict})
    labelled = ruled.filter("verdict is not null").select("url", "verdict")
    counts = gram_counts(
        labelled.select(F.col("verdict").alias("label"), F.col("url").alias("text")), False
    )
    models = GramModels(counts, _witten_bell, F.sum("n"), lambda known: 1 / 256)
    if len(models.labels) < 2:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).withColumn(
            "score", F.lit(None).cast("double")
        )
    scored = materialize(_scored(ruled, models))
    least = _threshold(scored.filter("verdict is not null"))
    judged = F.when(F.col("score") >= least, "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce("verdict", judged))
