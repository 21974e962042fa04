"""Every operator on odd rows, against plain Python where the result is exact."""

from __future__ import annotations

import glob
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import bpe, chargrams, langid, licenses, mixing, neardup, neighbours, pages, quality, suffixes, urls
from salesmart.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_text(frame):
    return {r["text"]: r for r in frame.collect()}


def test_quality_measures(odd_documents):
    found = quality.with_measures(odd_documents)
    for text, row in by_text(found).items():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {
            j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)
        }
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == expected


def test_quality_verdict_on_an_empty_table(odd_documents):
    nothing = quality.with_measures(odd_documents.limit(0))
    assert quality.with_verdict(nothing, quality.estimate_rules(nothing)).count() == 0


def test_license_phrases(odd_documents):
    not_word = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    for text, row in by_text(licenses.scan_licenses(odd_documents)).items():
        words = [w.lower() for w in not_word.split(text or "") if w]
        places = [i for i in range(len(words)) if words[i : i + 2] == ["mit", "license"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((places[0], places[-1]) if places else (None, None))
        assert row["labels"] == ("mit" if places else "")


def test_license_template_without_its_name(spark):
    text = "foo " * 50 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this " \
        "software and associated documentation files, to deal in the Software without any limits." + " bar" * 50
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["labels"], row["base_labels"], row["n_base"]) == ("mit", "", 0)
    assert 0.8 <= row["score"] < 1


def test_mix_meets_targets(odd_documents, spark):
    rows = mixing.mix(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=4)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert mixing.mix(odd_documents.limit(0)).count() == 0
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns


def test_every_stretch_of_a_mix_has_the_target_shares(spark):
    rows = [(i, f"{i} two three four five", "a" if i < 100 else "b") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r["source"] for r in mixing.mixed_documents(table).collect()]
    assert (order.count("a"), order.count("b")) == (200, 400), "the small source is taken twice"
    assert all(18 <= order[i : i + 60].count("a") <= 22 for i in range(0, 600, 60))


def test_tokens_decode_to_the_text(odd_documents):
    for row in bpe.encode_and_decode(odd_documents, bpe.vocabulary_path()).collect():
        assert row["decoded"] == (row["text"] or "")


def test_removed_passages(odd_documents):
    documents = odd_documents.collect()
    strings = Counter()
    for r in documents:
        body = (r["text"] or "").encode()
        strings.update(body[i : i + 200] for i in range(len(body) - 199))
    for r in suffixes.remove_repeats(odd_documents).collect():
        body = (r["text"] or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 199):
            if strings[body[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(r["kept"]) == bytes(b for b, g in zip(body, gone) if not g)
        assert sum(z - a for a, z in r["removed"]) == gone.sum()
    assert suffixes.remove_repeats(odd_documents.limit(0)).count() == 0


def test_near_duplicates(odd_documents):
    rows = neardup.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    classes = {r["doc_id"]: r for r in rows}
    assert {classes[i]["class_id"] for i in (4, 5, 6, 7)} == {4}
    assert classes[7]["n_links"] == 5  # two rows with id 4, 5, 6 and the one without an id
    assert all(classes[i]["class_id"] == i and not classes[i]["n_links"] for i in (0, 1, 2, 3, 8, 9, 14))
    assert neardup.near_duplicates(odd_documents.limit(0)).count() == 0


def test_similar_texts_join_when_one_is_unlike_the_smallest(spark):
    shared = list(range(1000, 1100))
    own = {-9: 500, -5: 18, 1: 5, 2: 20}  # the first shares nothing but the bucket
    sets = [(b, [*(shared if b != -9 else []), *range(b * 10000, b * 10000 + n)]) for b, n in own.items()]
    sets = spark.createDataFrame(sets, "body long, shingles array<int>")
    placed = sets.select("body", F.lit(7).cast("long").alias("bucket"))
    labels = neardup._classes(neardup._links(placed, sets, 0.8))
    assert {r["body"]: r["label"] for r in labels.collect()} == {-5: -5, 1: -5, 2: -5}


def test_neighbours_of_odd_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, i / 100]) for i in range(60)] + [(60, None), (61, [0.0, 0.0]), (62, [nan, 1.0]), (80, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"]) for r in found] == [(q, k) for q in (0, 20, 40, 80) for k in (1, 2, 3)]
    assert [r["vec_id"] for r in found[:3]] == [1, 2, 3], "equal scores go to the smaller id"
    assert [r["vec_id"] for r in found[3:6]] == [59, 58, 57]
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0


def test_languages(spark):
    texts = {"en": "the cat and the dog with that thing", "fr": "le chat est dans une maison avec elle"}
    table = spark.createDataFrame([(t, k) for k, t in texts.items()] * 3, "text string, lang string")
    models = langid.learn_languages(table)
    asked = spark.createDataFrame([("that dog",), ("une maison",), ("12 !",), (None,)], "text string")
    found = {r["text"]: r["lang_pred"] for r in langid.identify(asked, models).collect()}
    assert found == {"that dog": "en", "une maison": "fr", "12 !": "und", None: "und"}
    assert langid.learn_languages(table.limit(0)) is None
    assert {r["lang_pred"] for r in langid.identify(asked, None).collect()} == {"und"}


def test_models_keep_the_rarest_grams(spark):
    rows = [("a", "ab " * 500_000), ("a", "qxz"), ("b", "cd " * 500_000)]
    models = langid.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    found = langid.identify(spark.createDataFrame([("qxz",)], "text string"), models).first()
    assert found["lang_pred"] == "a" and found["score"] > 0.9


def test_scoring_neither_stores_nor_shuffles_texts(spark):
    table = spark.createDataFrame([("the cat " * 9, "en"), ("le chat " * 9, "fr")], "text string, lang string")
    models = langid.learn_languages(table)
    stored = glob.glob(f"{shared_dir(spark)}/table-*")
    found = langid.identify(table, models).select("lang_pred")
    for path in set(glob.glob(f"{shared_dir(spark)}/table-*")) - set(stored):
        assert "text" not in spark.read.parquet(path).columns
    joined = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in joined and "MapInArrow" not in joined
    assert sorted(r["lang_pred"] for r in found.collect()) == ["en", "fr"]


def test_grams_outside_the_table_count_as_much(spark, monkeypatch):
    texts = {"en": "the cat and the dog with that thing", "fr": "le chat est dans une maison avec elle"}
    table = spark.createDataFrame([(t, k) for k, t in texts.items()] * 3, "text string, lang string")
    models = langid.learn_languages(table)
    asked = [("that dog sat",), ("une maison",), ("une maison",), ("xyz",), ("12 !",), ("",), (None,)]
    asked = spark.createDataFrame(asked, "text string")
    want = sorted(map(tuple, langid.identify(asked, models).fillna("null", "text").collect()))
    for size in (0, 60):
        monkeypatch.setattr(chargrams, "TABLE", size)
        found = sorted(map(tuple, langid.identify(asked, models).fillna("null", "text").collect()))
        assert [r[:2] for r in found] == [r[:2] for r in want] and len(found) == 7
        for got, row in zip(found, want):
            assert got[2:] == pytest.approx(row[2:])


def test_model_probabilities_add_up_to_one(spark):
    table = spark.createDataFrame([("a", "abcab bca"), ("b", "cab")], "label string, text string")
    models = langid.LanguageModels(chargrams.gram_counts(table, True)).grams
    after = chargrams.grams(np.array([ord(c) for c in "ab "], np.uint64))[1] & ~np.uint64(0xFFFF)
    asked = spark.createDataFrame([(int(after) | ord(c),) for c in "abc "], "gram long")
    sums = np.sum([r["p"] for r in models.probabilities(asked).collect()], axis=0)
    # The rest is left for characters that the label has not met.
    assert np.all(sums <= 1) and sums[0] > 0.9


def test_url_rules(spark):
    cases = {
        "http://A.Example.ORG/en/2?x#y": ("a.example.org", "/en/2", "org/", "allow"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, None),
        "no host": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    for row in urls.filter_urls(table).collect():
        host, path, rule, verdict = cases[row["url"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ([verdict] if verdict else ["allow", "block"])


def test_pages_without_url_or_html(spark):
    rows = [(1, None, None), (2, "http://a.b/1", "<p>x  y"), (3, "http://a.b/2", "")]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: "", 2: "x y", 3: ""}


def test_short_stories_amid_copies_lose_the_menu_in_any_partitioning(spark):
    page = "<div>" + "Menu and notices. " * 40 + "</div><div>{}</div>"
    stories = ["One."] * 9 + ["Two."] * 9 + ["Three."]
    rows = [(i, f"http://a.b/{i:02}", page.format(x)) for i, x in enumerate(stories)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found = {r["page_id"]: r["text"] for r in pages.extract_articles(table).collect()}
            assert found == dict(enumerate(stories))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
