"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, repeated
as often as its limit allows. A document's virtual finish time is the words
its source has sent up to its end, divided by the source's target. The
sources' targets add up to the budget, so all queues reach time 1 exactly
when the budget is spent: range-sorting by finish time interleaves the
sources at their weights, and cutting at time 1 truncates at the budget.

Running totals never gather a source in one task. A document's hash is read
as base-256 digits; word counts are summed per digit prefix, and each total
is the sum of the totals before it on every level, so no window sees more
than 256 prefixes or the rows of one prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm.words import word_count

DIGITS = 256


def source_sizes(documents: DataFrame) -> DataFrame:
    """Words per source (``source``, ``source_size``), NULL being a source of its own."""
    return documents.groupBy("source").agg(F.sum(word_count()).alias("source_size"))


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code
    point order, NULL last. The table has one row per source."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(values, place % len(weights)))


def fill_targets(weighted: DataFrame, share: float, limit: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by ``weight``; a
    target stops at ``limit`` times its source's size and the excess is dealt
    again by weight among the others.

    Sources are taken in order of the level (words per unit of weight) at
    which they fill up. The common level of the rest is the first one at
    which the next source does not fill up. ``share`` must not exceed
    ``limit``. Weights must be positive.
    """
    order = W.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    onward = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(1))
    levels = (
        weighted.withColumn("_cap", F.col("source_size") * F.lit(float(limit)))
        .withColumn("_full_at", F.col("_cap") / F.col("weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "_level",
            (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward),
        )
    )
    fits = F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))
    level = F.coalesce(F.min(fits).over(everything)["_level"], F.max("_full_at").over(everything))
    return levels.withColumn("target", F.least("_cap", level * F.col("weight"))).select(
        "source", "source_size", "weight", "target"
    )


def _words_before(queued: DataFrame) -> DataFrame:
    """Add ``_before``: the words of the documents ahead in the same source."""
    first = F.shiftrightunsigned("_hash", 56)
    second = F.shiftrightunsigned("_hash", 48).bitwiseAND(DIGITS - 1)
    rows = queued.withColumn("_d1", first).withColumn("_d2", second)
    ahead = (W.unboundedPreceding, -1)
    fine = rows.groupBy("_queue", "_d1", "_d2").agg(F.sum("size").alias("_sum"))
    coarse = fine.groupBy("_queue", "_d1").agg(F.sum("_sum").alias("_sum"))
    coarse = coarse.select(
        "_queue",
        "_d1",
        F.sum("_sum").over(W.partitionBy("_queue").orderBy("_d1").rowsBetween(*ahead)).alias("_o1"),
    )
    fine = fine.withColumn(
        "_o2", F.sum("_sum").over(W.partitionBy("_queue", "_d1").orderBy("_d2").rowsBetween(*ahead))
    ).drop("_sum")
    within = W.partitionBy("_queue", "_d1", "_d2").orderBy("_hash", "size").rowsBetween(*ahead)
    zero = F.lit(0)
    return (
        rows.withColumn("_o3", F.sum("size").over(within))
        .join(fine.join(coarse, ["_queue", "_d1"]), ["_queue", "_d1", "_d2"])
        .withColumn("_before", sum((F.coalesce(f"_o{i}", zero) for i in (1, 2, 3)), zero))
        .drop("_d1", "_d2", "_o1", "_o2", "_o3")
    )


def _taken(turn: int) -> Column:
    """Words taken when the source's queue comes round for the ``turn``-th time (from 0)."""
    left = F.floor(F.col("target") + 0.5) - (F.col("source_size") * turn + F.col("_before"))
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 17,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row per document: ``keep``, ``size`` (its words), ``source_size``,
    ``target`` (its source's), ``taken`` (words the mix takes, repeats
    counted) and ``finish`` (virtual time at which its first copy ends).

    The last document of a source is cut where the budget ends, so a source
    gives its target to the word. Order depends only on ``doc_id``, the text
    and ``seed``; equal rows are interchangeable. A document without words
    takes no part (``taken`` 0). A NULL source is a source. An empty table
    gives an empty result.
    """
    targets = fill_targets(cyclic_weights(source_sizes(documents), weights), share, limit)
    targets = targets.withColumn("_queue", F.xxhash64(F.col("source").isNull(), "source"))
    columns = [F.col(c) for c in dict.fromkeys(keep)]
    queued = documents.select(
        *columns,
        F.xxhash64(F.col("source").isNull(), "source").alias("_queue"),
        word_count().alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash"),
    )
    turns = range(int(-(-limit // 1)))
    return (
        _words_before(queued)
        .join(targets.select("_queue", "source_size", "target"), "_queue")
        .withColumn("taken", sum((_taken(t) for t in turns), F.lit(0)).cast("long"))
        .withColumn(
            "finish",
            F.when(F.col("target") > 0, (F.col("_before") + F.col("size")) / F.col("target")),
        )
        .select(*keep, "size", "source_size", "target", "taken", "finish")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed table itself: the columns of ``documents``, one row for each
    copy taken, range-sorted by virtual finish time. The document cut at the
    end of the budget is kept whole."""
    columns = documents.columns
    rows = documents.withColumn("_row", F.struct(*columns))
    mixed = mix(rows, keep=("_row",), **options)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return (
        mixed.filter(F.col("taken") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
        .orderBy(F.col("finish") + (F.col("_copy") - 1) * F.col("source_size") / F.col("target"))
        .select("_row.*")
    )
