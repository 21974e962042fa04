"""Article text of whole pages and sites, made up for the tests."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from made_up import sentence
from salesmart.llm import pages

LAYOUTS = {
    "<div id='content' class='no-sidebar'><p>The story.</div>": "The story.",
    "<div class='layout with-sidebar'><article><p>The story.</article></div>": "The story.",
    "<form id='aspnetForm'><input type=hidden><div><p>The story.</div><label>Search</label></form>": "The story.",
    "<div class='post'><header><h1>Headline</h1></header><p>Body</div>": "Headline\n\nBody",
    "<header><nav>Menu</nav><h1>Site</h1></header><p>Body<div class='site-footer'>Imprint</div>": "Body",
    "<p>Body<section id='comments'><p>Long comment, longer than all else.</section><form class='search'>Go</form>": "Body",
    "<div class='page menu'><main><h1>Headline</h1></main></div><aside><article>Teaser</article></aside>": "Headline",
    "<nav>Menu</nav><footer>Imprint</footer>": "",
}


@pytest.mark.parametrize("html", LAYOUTS)
def test_common_layouts_keep_their_story(html):
    lines = pages.page_lines(html)
    assert pages.main_text(lines, []) == LAYOUTS[html]


def _site(n):
    """Hosts with menus of their own, stories of all lengths, copies and odd rows."""
    r = random.Random(4)
    rows = [(1, None, "<p>no url"), (2, "http://alone.x/a", "<p>only page"), (3, "http://h1.x/3", None)]
    for i in range(10, n):
        host = r.choice(["h1.x", "h1.x", "H2.x", "h3.x"])
        story = sentence(i if r.random() < 0.7 else i % 7, r.randint(1, 40))
        menu = "".join(f"<div>{host} item {j}</div>" for j in range(r.randint(3, 5)))
        rows.append((i, f"https://{host}/{r.choice('abc')}/{i % 50}", f"<body>{menu}<div>{story}</div><div>Imprint of {host}</div>"))
    return rows + rows[-3:]


def _brute_force(rows):
    """Each page against the nearest different pages in the order of all URLs."""
    def key(row):
        host, _, path = (row[1] or "").partition("://")[2].partition("/")
        return host.lower(), f"/{path}" if host else "", row[0]

    ordered = sorted(rows, key=key)
    lines = [pages.page_lines(html or "") for _, _, html in ordered]
    found = {}
    for i, row in enumerate(ordered):
        host, path, _ = key(row)
        near = []
        for places in (range(i - 1, -1, -1), range(i + 1, len(ordered))):
            other = next((j for j in places if key(ordered[j])[0] != host or lines[j] != lines[i]), None)
            if other is not None and host and key(ordered[other])[0] == host:
                near.append((-len(commonprefix([path, key(ordered[other])[1]])), lines[other]))
        found[row[0]] = pages.main_text(lines[i], [x for _, x in sorted(near, key=lambda x: x[0])])
    return found


def test_a_site_equals_brute_force_whatever_its_columns(spark):
    rows = _site(400)
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    clash = table.selectExpr("*", "1 AS part", "2 AS given", "3 AS Kind", "4 AS _host", "5 AS `a.b`", "'x' AS text")
    done = pages.extract_articles(clash)
    assert done.columns == ["page_id", "url", "part", "given", "Kind", "_host", "a.b", "text"]
    found = done.collect()
    assert len(found) == len(rows) and {tuple(r)[2:7] for r in found} == {(1, 2, 3, 4, 5)}
    assert {r.page_id: r.text for r in found} == _brute_force(rows)
    assert pages.extract_articles(table.limit(0)).count() == 0
