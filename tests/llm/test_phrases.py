"""Phrase fingerprints against phrase sets compared in full."""

from __future__ import annotations

from pyspark.sql import functions as F

from made_up import sentence
from salesmart.llm import phrases


def _phrases(text):
    """Every piece that is one character longer than a piece seen before."""
    found, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


def _share(a, b):
    a, b = _phrases(a), _phrases(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def _likeness(spark, pairs, size):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    marks = rows.select("i", phrases.fingerprint(F.col("a"), size).alias("a"), phrases.fingerprint(F.col("b"), size).alias("b"))
    return [r[1] for r in marks.select("i", phrases.likeness(F.col("a"), F.col("b"), size)).orderBy("i").collect()]


def test_whole_signatures_give_the_exact_share(spark):
    texts = ["", "a", "aaaaaaa", "abcabcabc", "ÀÉ 文字列 🎉", sentence(1, 30), sentence(1, 25) + sentence(2, 8)]
    pairs = [(a, b) for a in texts for b in texts]
    for (a, b), got in zip(pairs, _likeness(spark, pairs, 100_000)):
        assert abs(got - _share(a, b)) < 1e-12, (a, b)


def test_estimates_stay_near_the_exact_share(spark):
    pairs = [(sentence(i, 600), sentence(i, 60 * (i % 11)) + " " + sentence(-i - 1, 600 - 60 * (i % 11))) for i in range(44)]
    errors = [got - _share(a, b) for (a, b), got in zip(pairs, _likeness(spark, pairs, phrases.SIZE))]
    assert max(map(abs, errors)) < 4 * 0.5 / phrases.SIZE**0.5


def test_odd_rows_copies_and_clashing_columns(spark, odd_documents):
    rows = phrases.with_fingerprint(odd_documents.withColumn("given", F.lit(1)).withColumn("Fingerprint", F.lit(2)))
    assert rows.columns == [*odd_documents.columns, "given", "fingerprint"]
    found = {}
    for r in rows.collect():
        assert found.setdefault(r.text or "", r.fingerprint) == r.fingerprint
        assert (r.fingerprint == "") == (not r.text)
    assert len(set(found.values())) == len(found)
    assert phrases.with_fingerprint(odd_documents.limit(0)).count() == 0
