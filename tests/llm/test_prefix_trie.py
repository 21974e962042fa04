"""The conversation trie against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.llm import prefix_trie, ranking

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(rows, conversations=()):
    talks = {c: [] for c in conversations}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children[node]), *sums[node],
            hashlib.sha256(",".join(str(c) for c in inside if len(talks[c]) == len(node)).encode()).hexdigest(),
        )
        for node, inside in members.items()
    )


def _compare(spark, rows, conversations=None):
    named = conversations and spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), named or None)
    assert sorted(tuple(r) for r in found.select(*COLUMNS).collect()) == _expected(rows, conversations or ())
    return found


def _talks(n, seed=1):
    """Made-up chats with many common starts, NULLs and one very long chat."""
    r = random.Random(seed)
    rows = [
        (c, t, r.choice(["user", "assistant", None]), r.choice(["hi", "hé", "", None]))
        for c in range(n) for t in range(r.randint(1, 6))
    ]
    return rows + [(n, t, "user", f"line {t % 3}") for t in range(300)] + [(n + 1, t, "user", f"line {t % 3}") for t in range(200)]


def test_trie_of_shared_repeated_and_turnless_chats(spark):
    rows = _talks(400)
    rows += rows[:3] + [(900, None, "user", "first"), (900, 0, "user", "second"), (-5, 0, "user", "hi")]
    found = _compare(spark, rows, [1, 2, 5000, 5001])
    places = sorted(p for r in found.collect() for p in (r.enters, r.leaves_at))
    assert places == list(range(2 * found.count()))


def test_few_equal_and_no_chats(spark):
    _compare(spark, [(7, 1, "user", "only")])
    _compare(spark, [(c, t, "user", "same") for c in range(2000) for t in range(2)])
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert prefix_trie.prefix_trie(spark.createDataFrame([(None, 1, "user", "x")], TURNS)).count() == 0


def test_sums_along_a_shuffled_list(spark):
    order = random.Random(5).sample(range(3000), 3000)
    rows = [(str(a), str(b) if b is not None else None, a) for a, b in zip(order, [*order[1:], None])]
    elements = spark.createDataFrame(rows, "id string, next string, w long")
    before, expected = 0, {}
    for a in order:
        expected[str(a)], before = before, before + a
    for short in (50, 10_000):
        found = ranking.sums_before(elements, ["w"], short).collect()
        assert len(found) == 3000 and dict((r.id, r.w) for r in found) == expected
    assert ranking.sums_before(elements.filter(F.lit(False)), ["w"]).count() == 0
