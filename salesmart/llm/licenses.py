"""Find license notices: exact phrases, and text blocks that contain most of
a notice's words.

The second search is an exact set-similarity join between text blocks and
notice templates. Words are ordered by how often they occur in the whole
corpus, rarest first. A block that contains a share ``containment`` of a
template's words must contain one of its few rarest words (prefix filter)
and have enough template words at all (length filter), and from the place of
the first common word on, enough words must be left on both sides
(positional filter). Whatever passes is counted word by word.

Everything is DataFrame expressions; documents without a rare template word
never leave the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_of

#: What is not a word: ASCII other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrase of consecutive words and the label it gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Label and the opening words of the notice that people paste into files.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files to deal in the software without restriction",
    "apache": "licensed under the apache license version 2 0 you may not use this file except in "
    "compliance with the license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc": "this work is licensed under a creative commons attribution license",
    "cc-by-nc": "licensed under cc by nc 4 0",
}


def _spaced(column: str) -> Column:
    """Words in lower case, each with one space before it, and a space at the end."""
    joined = F.regexp_replace(F.concat(F.lit(" "), text_of(column), F.lit(" ")), NOT_WORD, " ")
    # lower() is faster and differs in ASCII only for the Kelvin sign and the dotted capital I.
    special = joined.contains("\u212a") | joined.contains("\u0130")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(special, F.translate(joined, upper, upper.lower())).otherwise(F.lower(joined))


def _spaces(c: Column) -> Column:
    return (F.octet_length(c) - F.octet_length(F.replace(c, F.lit(" "), F.lit("")))).cast("long")


def _phrase_columns(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Places of the phrase, and the word index of the first and the last."""
    found = words.contains(f" {phrase} ")
    pattern = f" {phrase}(?= )"
    count = F.when(found, F.regexp_count(words, F.lit(pattern))).otherwise(F.lit(0))
    pieces = F.split(words, pattern, -1)
    first = F.when(found, _spaces(F.get(pieces, F.lit(0))))
    after = _spaces(F.element_at(pieces, -1)) - 1
    last = F.when(found, _spaces(words) - 1 - after - len(phrase.split()))
    return count.cast("long"), first, last


def _ranked_templates(words: DataFrame, templates: dict[str, str]) -> dict[str, list[str]]:
    """Each template's distinct words, rarest in the corpus first.

    The counts cover every document; what reaches the driver has one row per
    word of the templates.
    """
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    counts = (
        words.select(F.explode(F.split("_words", " ")).alias("w"))
        .filter(F.col("w").isin(vocabulary))
        .groupBy("w")
        .count()
    )
    seen = {r["w"]: r["count"] for r in counts.collect()}
    return {
        label: sorted(set(t.split()), key=lambda w: (seen.get(w, 0), w))
        for label, t in templates.items()
    }


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """The documents with ``n_words``, ``n_base`` (places of all phrases),
    ``first_word`` and ``last_word`` (smallest and largest start, counted in
    words from 0), ``base_labels``, ``labels`` (phrases' and templates',
    distinct, sorted, joined by commas) and ``score`` (1 with a phrase, else
    the largest share of a template found in a block, 0 with none).

    A block is a window of twice the template's length in words; windows
    overlap by half, so no notice is cut. NULL text is empty. Phrases and
    templates are given in lower case, words parted by one space.
    """
    own = [c for c in documents.columns if c not in ("_words", "_found")]
    words = documents.select(*own, _spaced("text").alias("_words"))
    ranked = _ranked_templates(words, templates)

    hits = []
    for label, order in ranked.items():
        need = max(1, math.ceil(containment * len(order) - 1e-9))
        prefix = order[: len(order) - need + 1]
        length = len(templates[label].split())
        candidate = F.lit(False)
        for w in prefix:
            candidate = candidate | F.col("_words").contains(f" {w} ")
        hits.append(
            F.when(candidate, _containment(order, need, length, label)).otherwise(
                F.lit(None).cast("struct<label:string,share:double>")
            )
        )
    found = F.filter(F.array(*hits), lambda h: h.isNotNull() & h["share"].isNotNull())

    marks = {p: _phrase_columns(F.col("_words"), p) for p in phrases}
    base = F.array_compact(
        F.array(*[F.when(n > 0, F.lit(phrases[p])) for p, (n, _, _) in marks.items()])
    )
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    no_long = F.lit(None).cast("long")
    named = F.transform("_found", lambda h: h["label"])
    n_base = sum((n for n, _, _ in marks.values()), F.lit(0).cast("long"))
    results = {
        "n_words": _spaces(F.col("_words")) - 1,
        "n_base": n_base,
        "first_word": F.least(no_long, no_long, *[f for _, f, _ in marks.values()]),
        "last_word": F.greatest(no_long, no_long, *[x for _, _, x in marks.values()]),
        "base_labels": joined(base),
        "labels": joined(F.concat(base, named)),
        "score": F.when(n_base > 0, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max(F.transform("_found", lambda h: h["share"])), F.lit(0.0))
        ),
    }
    kept = [c for c in own if c not in results]
    return words.withColumn("_found", found).select(
        *kept, *[c.alias(name) for name, c in results.items()]
    )


def _containment(order: list[str], need: int, length: int, label: str) -> Column:
    """The best block's share of the template, or NULL when no block has enough."""
    ranks = F.array(*[F.lit(w) for w in order])
    words = F.split(F.trim("_words"), " ")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words)), F.lit(length))

    def common(block: Column) -> Column:
        return F.array_intersect(ranks, block)  # in template order, rarest first

    def enough(c: Column) -> Column:
        first = F.array_position(ranks, F.get(c, F.lit(0)))
        return (F.size(c) >= need) & (len(order) - first + 1 >= need)

    blocks = F.transform(starts, lambda s: common(F.slice(words, s, 2 * length)))
    best = F.array_max(F.transform(F.filter(blocks, enough), lambda c: F.size(c)))
    return F.struct(F.lit(label).alias("label"), (best / F.lit(float(len(order)))).alias("share"))
