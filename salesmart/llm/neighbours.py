"""Nearest neighbours by inner product with a forest of random-projection trees.

The trees are fitted on a bounded sample and every vector is filed under its
leaf in each tree. A query walks all trees through one priority queue, the
most promising node first, until the leaves it has seen hold nearly all of
its nearest sample vectors; isotropic data thus gets a wider search than
clustered data. The vectors in those leaves are scored exactly.

Equal vectors are filed once, so a vector that a third of all rows share
weighs no more than any other. A task passes on only the best it has found for
each query, in one row, so what is shuffled and merged grows with the queries
and not with the pairs that were scored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize


class Forest:
    """Balanced trees of hyperplanes. A tree's nodes are numbered from 1, the
    children of node i being 2i and 2i + 1; the last level are leaves."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.sample, self.trees, self.depth = sample, trees, depth
        self.normals = np.zeros((trees, 1 << depth, sample.shape[1]))
        self.offsets = np.zeros((trees, 1 << depth))
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        for tree in range(trees):
            members = {1: np.arange(len(sample))}
            for node in range(1, 1 << depth):
                own = members.pop(node)
                a, b = random.choice(own, 2) if len(own) else (0, 0)
                normal = unit[a] - unit[b]
                if not normal.any():
                    normal = random.normal(size=sample.shape[1])
                normal /= np.linalg.norm(normal)
                far = sample[own] @ normal
                offset = np.median(far) if len(own) else 0.0
                self.normals[tree, node], self.offsets[tree, node] = normal, offset
                members[2 * node], members[2 * node + 1] = own[far < offset], own[far >= offset]
        self.homes = self.leaves(sample)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (rows) in each tree (columns)."""
        out = np.ones((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            for _ in range(self.depth):
                node = out[:, tree]
                far = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                out[:, tree] = 2 * node + (far >= self.offsets[tree, node])
        return out

    def search(self, query: np.ndarray, nearest: np.ndarray, covered: float) -> list[tuple[int, int]]:
        """Leaves (tree, leaf) in order of promise, until they hold a share
        ``covered`` of the ``nearest`` sample vectors."""
        margins = self.normals @ query - self.offsets
        queue = [(-np.inf, tree, 1) for tree in range(self.trees)]
        missing, enough = np.ones(len(nearest), bool), (1 - covered) * len(nearest)
        homes, seen = self.homes[nearest], []
        while queue and missing.sum() > enough:
            worst, tree, node = heapq.heappop(queue)
            if node >> self.depth:
                seen.append((tree, node))
                missing &= homes[:, tree] != node
                continue
            margin = margins[tree, node]
            heapq.heappush(queue, (max(worst, margin), tree, 2 * node))
            heapq.heappush(queue, (max(worst, -margin), tree, 2 * node + 1))
        return seen


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has the table's usual length, only finite components
    and one that is not zero, as ``vec_id`` and ``v`` (doubles)."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    usual = v.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return v.filter(F.size("v") == (usual["n"] if usual else 0))


#: Scored pairs that a task holds before it drops those that are not among the best.
HELD_PAIRS = 1_000_000


def _best(pairs: np.ndarray, k: int) -> np.ndarray:
    """Of each query's pairs (``query``, ``key``, ``score``) the ``k`` with the
    highest scores, more if several share the last, each pair once."""
    pairs = pairs[np.lexsort((pairs["key"], -pairs["score"], pairs["query"]))]
    again = (pairs["query"][1:] == pairs["query"][:-1]) & (pairs["key"][1:] == pairs["key"][:-1])
    pairs = pairs[np.concatenate([[True], ~again])[: len(pairs)]]
    _, starts, counts = np.unique(pairs["query"], return_index=True, return_counts=True)
    least = pairs["score"][starts + np.minimum(counts, k) - 1]
    return pairs[pairs["score"] >= np.repeat(least, counts)]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def nearest_neighbours(
    vectors: DataFrame,
    every: int = 20,
    k: int = 20,
    trees: int = 3,
    leaf_rows: int = 1000,
    sample_rows: int = 10_000,
    covered: float = 0.97,
) -> DataFrame:
    """For each vector whose ``vec_id`` is divisible by ``every``: the ``k``
    nearest others found (``query_id``, ``rank`` from 1, ``vec_id``,
    ``score``), nearest first, ties to the smaller ``vec_id``.

    ``sample_rows`` bounds what the driver and each task hold of the table.
    Vectors that are NULL, all zero, not finite throughout or of another
    length than most take no part. A repeated ``vec_id`` with the same vector
    counts once. An empty table gives no rows.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = _usable(vectors).withColumn("key", F.xxhash64("v"))
    rows = materialize(rows.groupBy("key", "vec_id").agg(F.any_value("v").alias("v")))
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's nearest.
    place = F.row_number().over(W.partitionBy("key").orderBy("vec_id"))
    ids = rows.select("key", "vec_id").withColumn("place", place).filter(F.col("place") <= k + 1)
    asked = rows.filter(F.col("vec_id") % every == 0).select("key", F.col("vec_id").alias("query_id"))
    kinds = rows.groupBy("key").agg(
        F.any_value("v").alias("v"), F.bool_or(F.col("vec_id") % every == 0).alias("asks")
    )
    kinds = materialize(kinds)
    taken = kinds.orderBy(F.xxhash64("key")).limit(sample_rows).select("key", "v").toArrow()
    if not taken.num_rows:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    sample_keys, sample = np.asarray(taken["key"]), _matrix(taken["v"].combine_chunks())
    wanted = min(kinds.count() / leaf_rows, len(sample) / 16)
    forest = Forest(sample, trees, max(0, int(np.ceil(np.log2(max(1.0, wanted))))))
    shared = vectors.sparkSession.sparkContext.broadcast(cloudpickle.dumps((forest, sample_keys)))
    names = ["tree", "leaf", "key", "v", "least"]
    schema = "tree int, leaf int, key long, v array<double>, least double"

    def batch_of(tree, leaf, batch: pa.RecordBatch, at: np.ndarray, least) -> pa.RecordBatch:
        kept = batch.take(pa.array(at))
        columns = [pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()), kept.column(0), kept.column(1), least]
        return pa.RecordBatch.from_arrays(columns, names)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector under its leaf in each tree (``least`` is NULL)."""
        forest, _ = cloudpickle.loads(shared.value)
        for batch in batches:
            leaves = forest.leaves(_matrix(batch.column(1))) if batch.num_rows else np.empty((0, trees))
            for tree in range(trees):
                n = batch.num_rows
                yield batch_of(np.full(n, tree), leaves[:, tree], batch, np.arange(n), pa.nulls(n, pa.float64()))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query under each leaf it has to see; ``least`` is a score that
        its k nearest reach, as more than k sample vectors in those leaves do."""
        forest, keys = cloudpickle.loads(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                queries = _matrix(batch.column(1))
                scores = queries @ forest.sample.T
                scores[np.asarray(batch.column(0))[:, None] == keys] = -np.inf
                order = np.argsort(-scores, axis=1)[:, : 2 * k]
                seen, at, least = [], [], []
                for i, near in enumerate(order):
                    found = forest.search(queries[i], near, covered)
                    seen += found
                    at += [i] * len(found)
                    least += [scores[i, near[-1]] - 1e-9 if len(near) == 2 * k else -np.inf] * len(found)
                tree, leaf = np.array(seen, np.int64).reshape(-1, 2).T
                yield batch_of(tree, leaf, batch, np.array(at, np.int64), pa.array(least, pa.float64()))

    def score(there: tuple[np.ndarray, np.ndarray], asking: tuple) -> Iterator[np.ndarray]:
        keys, candidates = there
        for start in range(0, len(asking[0]), 500):
            own, queries, least = (x[start : start + 500] for x in asking)
            scores = queries @ candidates.T
            if scores.shape[1] > k + 1:
                best = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)] - 1e-9
                least = np.maximum(least, best)
            q, c = np.nonzero(scores >= least[:, None])
            exact = (queries[q] * candidates[c]).sum(axis=1)
            pairs = np.empty(len(q), [("query", np.int64), ("key", np.int64), ("score", np.float64)])
            pairs["query"], pairs["key"], pairs["score"] = own[q], keys[c], exact
            yield pairs

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of each query in the leaves of this task, a row per query."""
        found, size = [], 0

        def rows() -> pa.RecordBatch:
            best = _best(np.concatenate(found), k + 1)
            queries, starts = np.unique(best["query"], return_index=True)
            pairs = pa.StructArray.from_arrays([pa.array(best["score"]), pa.array(best["key"])], ["score", "key"])
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(best)], pa.int32()), pairs)
            return pa.RecordBatch.from_arrays([pa.array(queries), lists], ["query", "found"])

        for pairs in scored_pairs(batches):
            found.append(pairs)
            size += len(pairs)
            if size > HELD_PAIRS:
                found = [_best(np.concatenate(found), k + 1)]
                size = len(found[0])
                if size > HELD_PAIRS // 2:
                    yield rows()
                    found, size = [], 0
        if size:
            yield rows()

    def scored_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held: list[tuple] = []
        last = None

        def flush() -> Iterator[np.ndarray]:
            keys, v, least = (np.concatenate(x) for x in zip(*held))
            asks = ~np.isnan(least)
            yield from score((keys[~asks], v[~asks]), (keys[asks], v[asks], least[asks]))

        for batch in batches:
            group = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))], axis=1)
            keys, v = np.asarray(batch.column(2)), _matrix(batch.column(3))
            least = batch.column(4).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            for a, z in zip([0, *cuts], [*cuts, len(group)]) if len(group) else ():
                if held and tuple(group[a]) != last:
                    yield from flush()
                    held = []
                last = tuple(group[a])
                held.append((keys[a:z], v[a:z], least[a:z]))
        if held:
            yield from flush()

    filed = kinds.select("key", "v").mapInArrow(file, schema)
    searched = kinds.filter("asks").select("key", "v").mapInArrow(ask, schema)
    scored = (
        filed.unionByName(searched)
        .repartition("tree", "leaf")
        .sortWithinPartitions("tree", "leaf")
        .mapInArrow(rank, "query long, found array<struct<score: double, key: long>>")
        .groupBy("query")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found"))), asc=False).alias("found"))
    )
    least = F.get("found", F.least(F.size("found"), F.lit(k + 1)) - 1)["score"]
    scored = scored.select("query", F.inline(F.filter("found", lambda pair: pair["score"] >= least)))
    order = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (
        scored.join(ids.drop("place"), "key")
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= k + 1)
        .groupBy(F.col("query").alias("key"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.join(best, "key")
        .select("query_id", F.posexplode(others).alias("rank", "b"))
        .select(
            F.col("query_id").cast(kind), (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score"
        )
    )
