"""The parts that need no Spark, against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Reference

from salesmart.llm import bpe, neardup, pages, suffixes
from salesmart.llm.rolling import window_minima


def test_suffix_array_equals_sorted_suffixes():
    r = random.Random(3)
    for trial in range(100):
        letters = (b"ab", b"abcd", b"a")[trial % 3]
        text = bytes(r.choices(letters, k=r.randint(1, 300)))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8), 50).tolist()
        assert sorted(order) == list(range(len(text)))
        assert [text[i : i + 50] for i in order] == sorted(text[i : i + 50] for i in range(len(text)))


def test_window_minima():
    values = np.random.default_rng(1).integers(0, 99, 60)
    for width in (1, 2, 5, 8, 60):
        expected = [values[i : i + width].min() for i in range(61 - width)]
        assert window_minima(values, width).tolist() == expected


def test_tokens_equal_the_reference_library():
    import json

    path = bpe.vocabulary_path()
    reference = Reference.from_file(path)
    own = bpe.Tokenizer(json.load(open(path, encoding="utf-8")))
    parts = ["<|endoftext|>", " ", "  ", "\n", "'s", "é", "x" * 300, "12", "!", "😀", "\x00", "\x1c", "abc"]
    r = random.Random(5)
    for _ in range(2000):
        text = "".join(r.choices(parts, k=r.randint(0, 12)))
        ids = own.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_prefix_is_as_long_as_the_recall_allows():
    length = neardup.prefix_length(0.8, 0.995)
    assert 1 - (1 - 0.8**length) ** neardup.TREES >= 0.995
    assert 1 - (1 - 0.8 ** (length + 1)) ** neardup.TREES < 0.995


def test_shared_lines_are_a_longest_common_subsequence():
    assert pages.shared_lines(list("menuXtextfoot"), list("menuYotherfoot")) >= {0, 1, 2, 3}
    assert len(pages.shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert pages.shared_lines([], ["a"]) == set()


SITE = (
    "<html><head><title>t</title></head><body class='no-comments'><header>Site</header><div>Home</div>"
    "<div>{0}<p>Two &amp; <i>three</i><script>x('</p>')</script></div>"
    "<div class='comments'><p>nice!</p></div><div>Copyright</div>"
)


def test_differencing_deletes_what_pages_of_a_site_share():
    one, other = (pages.page_lines(SITE.format(x)) for x in ("First  story", "Second"))
    other = [x for x in other if not x[0].startswith("Two")]
    assert pages.main_text(one, [other]) == "First story\n\nTwo & three"
    assert "First story" in pages.main_text(one, [one]), "a copy of the page must not empty it"


def test_an_article_element_is_kept_whole():
    html = "<nav>Menu</nav><article><h1>T</h1><p><b>a<br>b<p>c<aside>ad</aside></article><p>later"
    lines = pages.page_lines(html)
    assert pages.main_text(lines, [lines]) == "T\n\na b\n\nc"


def test_a_teaser_in_an_article_element_does_not_replace_the_story():
    page = "<main><div>Menu of the site</div><div>{}</div><article>Teaser</article></main>"
    one, other = (pages.page_lines(page.format(x)) for x in ("The story", "Another one"))
    assert pages.main_text(one, [other]) == "The story\n\nTeaser"
