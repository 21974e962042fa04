"""Fact table layout for selective lookups by date, rep, territory and product.

Sorting by one key helps only lookups by that key. Here every key's values are
cut into slices of about equal row numbers, and rows are sorted along a Z-order
curve through the four-dimensional grid of slices. Rows that lie close on the
curve are close in every key, so each Parquet row group spans few slices of
each, and its statistics rule it out for most lookups by any one of them. With
n row groups a lookup reads about one in the fourth root of n: one in 30 of a
million. Bloom filters settle the rest for reps, who are many.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["date_key", "rep_key", "territory_key", "product_key"]
INFINITY = float("inf")


def _with_slices(fact: DataFrame, bits: int) -> tuple[DataFrame, list[Column]]:
    """Add the number of the slice each key lies in; NULL has the last. A value
    that fills several slices, like a best-selling product, gets one of its own."""
    slices = 2**bits
    shares = [i / slices for i in range(1, slices)]
    cuts = [sorted(set(found)) or [0.0] for found in fact.approxQuantile(KEYS, shares, 0.2 / slices)]
    names = [f"_slice_{key}" for key in KEYS]
    bucketizer = Bucketizer(
        splitsArray=[[-INFINITY, *c, INFINITY] for c in cuts], inputCols=KEYS, outputCols=names, handleInvalid="keep"
    )
    return bucketizer.transform(fact), [F.col(n).cast("bigint") for n in names]


def curve_position(slices: list[Column], bits: int) -> Column:
    """The place on the Z-order curve: the bits of all slice numbers in turn."""
    placed = [
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(slices) + i)
        for bit in range(bits)
        for i, number in enumerate(slices)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), placed)


def write_fact_layout(
    fact: DataFrame,
    path: str,
    bits: int = 6,
    row_group_bytes: int = 128 * 1024 * 1024,
    partitions: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``fact`` laid out for lookups by any of its four keys.

    Each key is cut into up to 2 to the power of ``bits`` slices. Rows with
    NULL keys are kept. Rows of one place on the curve may fill several files.
    """
    columns = fact.columns
    sliced, slices = _with_slices(fact, bits)
    order = [curve_position(slices, bits + 1).alias("_place"), *KEYS]  # a bit more for NULL
    laid = sliced.select(*columns, order[0])
    order[0] = "_place"
    laid = laid.repartitionByRange(partitions, *order) if partitions else laid.repartitionByRange(*order)
    (
        laid.sortWithinPartitions(*order)
        .drop("_place")
        .write.mode(mode)
        .option("parquet.bloom.filter.enabled#rep_key", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .parquet(path)
    )


def read_fact_layout(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a laid-out fact table back with its original columns."""
    return spark.read.parquet(path).select(*columns)
