"""Fill-in-the-middle texts against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from salesmart.llm import infilling


def _expected(doc_id, text, seed=7, rate=100, spm_rate=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _compare(documents, **options):
    done = infilling.fill_in_middle(documents, **options)
    rows = done.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, r.text, **options)
        assert r.back == (r.text or "")
    return rows


def test_parts_and_round_trip_of_odd_texts(odd_documents):
    assert {r.form for r in _compare(odd_documents)} == {"plain", "psm", "spm"}


def test_line_ends_markers_and_many_lines(spark):
    # made-up texts: only line feeds end a line, and dollar signs and backslashes are plain text
    texts = ["a\r\nb\rc\n\n\n", "\n", "a <P> b\nc", "$1 \\1 {2}\n%d\n", "<\nS><\n", "é🎉\n" * 50_000, "y" * 300_000, "x\n" * 3]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 4)], "doc_id long, text string")
    rows = _compare(documents)
    assert all(r.form == "plain" for r in rows if r.text.startswith("a <P>"))
    assert any(r.middle_chars > 50_000 for r in rows if r.middle_chars)


def test_rates_repeated_rows_and_clashing_columns(spark):
    documents = spark.createDataFrame([(i % 50, "a\nb\nc\nd") for i in range(100)], "doc_id long, text string")
    rows = _compare(documents, seed=3, rate=40, spm_rate=20)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert len({tuple(r) for r in rows}) == 50
    clash = documents.selectExpr("doc_id", "text", "1 AS given", "2 AS key", "3 AS N", "4 AS `a.b`")
    done = infilling.fill_in_middle(clash)
    assert done.columns == ["doc_id", "text", "given", "key", "a.b", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert {(r.given, r.key, r.n) for r in done.collect()} == {(1, 2, 4)}
    assert infilling.fill_in_middle(documents.limit(0)).count() == 0
