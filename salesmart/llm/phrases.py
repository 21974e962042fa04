"""Fingerprint texts by their Lempel-Ziv phrases.

A compressor of the Lempel-Ziv family cuts a text into phrases, each one
character longer than a phrase it has seen before. Two texts that would
compress well together share many phrases, so the share of common phrases
stands in for compressing them. Each text keeps only the smallest hashes of
its phrase set; two such signatures estimate that share without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import bring_back, set_aside
from salesmart.llm.words import text_of

#: Hashes kept per text. The estimate's standard error is at most 0.5 / sqrt(SIZE), here 0.044.
SIZE = 128

#: Hex digits of one hash.
DIGITS = 8

#: An odd number, so that it can be divided by modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def phrases(text: str) -> list[str]:
    """The distinct phrases of ``text`` in the order in which they stand in
    it, end to end. An unfinished phrase at the end is one already seen and
    adds nothing."""
    seen, phrase = {}, ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return list(seen)


def _signature(text: str, size: int) -> str:
    """The ``size`` smallest distinct phrase hashes, ascending, in hex.

    A phrase's hash is a polynomial in its characters, modulo 2**64. Phrases
    cover the text from its start, so all hashes come from differences of one
    running sum, divided by the power at which each phrase begins.
    """
    ends = np.cumsum(np.fromiter(map(len, phrases(text)), np.int64))
    if not len(ends):
        return ""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[: ends[-1]].astype(np.uint64)
    powers, inverses = (np.cumprod(np.full(len(codes), x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * powers)])
    starts = np.concatenate([[0], ends[:-1]])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    # The low bits of such a hash say little; folding the high ones in spreads them.
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes >>= np.uint64(32)
    if len(hashes) > size:
        hashes = np.partition(hashes, size)[:size]
    return np.sort(hashes).astype(">u4").tobytes().hex()


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The signature of each text as a hex string. NULL counts as empty, and
    an empty text has an empty fingerprint."""

    @F.pandas_udf("string")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: _signature(t or "", size))

    return signatures(text)


def likeness(one: Column, other: Column, size: int = SIZE) -> Column:
    """The estimated share of phrases, of all that either text has, that both
    have: 0 to 1. It is exact for texts with up to ``size`` phrases together.
    Two empty fingerprints are alike; a NULL gives NULL."""
    a, b = (F.regexp_extract_all(x, F.lit(f"(.{{{DIGITS}}})")) for x in (one, other))
    # The smallest hashes of both texts together are a fair sample of their union.
    sample = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    both = F.size(F.array_intersect(sample, F.array_intersect(a, b)))
    return F.when(one == other, 1.0).otherwise(both / F.greatest(F.size(sample), F.lit(1)))


def with_fingerprint(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """Add ``fingerprint``, the signature of the whole ``text``.

    Equal texts have equal fingerprints, so repeated rows agree; an empty
    table gives an empty result. Memory grows with the longest single text
    only. A given column named ``fingerprint`` is replaced.
    """
    rows = set_aside(documents, text=text_of())
    return bring_back(rows.withColumn("fingerprint", fingerprint(F.col("text"), size)), "fingerprint")
