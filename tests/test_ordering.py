"""Distributed rank, position and percentile against a brute-force answer."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from salesmart.functions.ordering import exact_percentiles, with_position, with_rank


def brute_rank(values, descending=True):
    """SQL RANK() with NULLs first: 1 + rows strictly before."""
    def before(a, b):
        if a is None:
            return False
        if b is None:
            return True
        return b > a if descending else b < a
    return [1 + sum(before(v, w) for w in values) for v in values]


def brute_percentile(values, q):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize("seed", range(6))
def test_rank_and_percentiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.choice([1, 2, 7, 40, 300])
    pool = [rng.randint(-5, 20) for _ in range(rng.randint(1, 12))]
    values = [None if rng.random() < 0.15 else float(rng.choice(pool)) for _ in range(n)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(5)
    got = {r.id: r.rk for r in with_rank(df, "v", "rk").collect()}
    assert [got[i] for i in range(n)] == brute_rank(values)
    asc = {r.id: r.rk for r in with_rank(df, "v", "rk", descending=False, nulls_first=True).collect()}
    assert [asc[i] for i in range(n)] == brute_rank(values, descending=False)
    row = exact_percentiles(df, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).first()
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        expected = brute_percentile(values, q)
        assert (row[name] is None) == (expected is None)
        if expected is not None:
            assert math.isclose(row[name], expected, rel_tol=1e-12, abs_tol=1e-12)


def test_positions_follow_a_total_order(spark):
    rows = [(i, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(7)
    placed = with_position(df, [F.col("k").asc(), F.col("id").asc()], "pos").collect()
    expected = {r[0]: p + 1 for p, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.id: r.pos for r in placed} == expected


def test_empty_input_gives_null_percentiles(spark):
    df = spark.createDataFrame([], "v double")
    row = exact_percentiles(df, "v", {"p": 0.5}).first()
    assert row.p is None


@pytest.mark.parametrize("descending,nulls_first", [(True, True), (True, False), (False, True), (False, False)])
def test_percentiles_from_any_rank_order(spark, descending, nulls_first):
    from salesmart.functions.ordering import percentiles_from_rank_table, rank_table

    rng = random.Random(7)
    values = [None if rng.random() < 0.2 else float(rng.randint(0, 9)) for _ in range(60)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    table = rank_table(df, "v", descending, nulls_first)
    row = percentiles_from_rank_table(table, "v", {"a": 0.25, "b": 0.75}, descending, nulls_first).first()
    assert math.isclose(row.a, brute_percentile(values, 0.25))
    assert math.isclose(row.b, brute_percentile(values, 0.75))
