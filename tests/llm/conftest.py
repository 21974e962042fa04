"""Small tables, made up for the tests, with the rows that break careless code."""

from __future__ import annotations

import pytest

from made_up import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs, empty and one-word texts, copies, near copies, a shared passage,
    a long word, other alphabets, and a repeated row."""
    base = sentence(1, 120)
    passage = sentence(2, 60)
    texts = [
        None, "", "  \n ", "one", base, base, base.replace(" ", "  ").upper(), base + " end",
        sentence(3, 40) + " " + passage + " " + sentence(4, 40),
        sentence(5, 40) + " " + passage + " " + sentence(6, 40),
        "x" * 3000, "ÀÉ 文字列 🎉 MIT License. " * 5, "a b c a b c\na b c\na b c", "a\nb\na\n\na",
        sentence(7, 2000),
    ]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)]
    rows += [rows[4], (None, base, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "n_words").repartition(4)
