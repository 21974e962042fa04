"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from salesmart.llm import neighbours


def _brute_force(ids, vectors, queries, k):
    scores = vectors @ vectors[queries].T
    for column, query in enumerate(queries):
        scores[query, column] = -np.inf
        order = np.lexsort((ids, -scores[:, column]))[:k]
        yield ids[query], [(ids[i], scores[i, column]) for i in order]


def test_recall_over_many_leaves_with_copies(spark):
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 12))
    vectors = centres[random.integers(0, 40, 4000)] + 0.4 * random.normal(size=(4000, 12))
    vectors[1000:1300] = vectors[999]  # one vector many times, also under ids that ask
    ids = np.arange(4000)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, k=10, leaf_rows=60, sample_rows=1000).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query, nearest in _brute_force(ids, vectors, ids[::20], 10):
        rows = sorted(found.pop(query))
        assert [r[0] for r in rows] == list(range(1, 11))
        assert all(abs(vectors[query] @ vectors[i] - score) < 1e-9 for _, i, score in rows)
        hits += len({i for i, _ in nearest} & {r[1] for r in rows})
    assert not found and hits / (200 * 10) > 0.9


def test_best_pairs_keep_ties_and_drop_repeats():
    rows = [(1, 5, 2.0), (1, 6, 3.0), (1, 5, 2.0), (1, 7, 2.0), (1, 8, 1.0), (2, 5, 0.5)]
    pairs = np.array(rows, [("query", np.int64), ("key", np.int64), ("score", np.float64)])
    assert [tuple(p) for p in neighbours._best(pairs, 2)] == [(1, 6, 3.0), (1, 5, 2.0), (1, 7, 2.0), (2, 5, 0.5)]
    assert len(neighbours._best(pairs[:0], 2)) == 0
