"""Running sums and next rows within groups of any size.

A window over a group puts the whole group into one task. Here the table is
range-sorted by group and order first, so a large group covers several
partitions. Windows then see one group within one partition, and what a group
carries over from one partition to the next is a table with less than one row
per partition, which is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize

#: The partition of the range sort that a row belongs to.
PART = "part"


def sorted_runs(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows``, range-sorted and stored, with their ``part``."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *group, *order)
    return materialize(ranged.withColumn(PART, F.spark_partition_id()))


def _with_carried(runs: DataFrame, group: list[str], carried: DataFrame) -> DataFrame:
    same = [F.col(f"r.{c}") == F.col(f"c.{c}") for c in (PART, *group)]
    names = [c for c in carried.columns if c not in (PART, *group)]
    return runs.alias("r").join(F.broadcast(carried).alias("c"), same, "left").select("r.*", *[f"c.{n}" for n in names])


def with_sums(runs: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add for each name in ``sums`` the sum of its column from the first row
    of the group up to and with each row. Group columns are never NULL."""
    before = W.partitionBy(*group).orderBy(PART).rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy(PART, *group).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    totals = runs.groupBy(PART, *group).agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    carried = totals.select(PART, *group, *[F.sum(n).over(before).alias(f"{n}_carried") for n in sums])
    carried = carried.filter(F.col(f"{next(iter(sums))}_carried").isNotNull())
    summed = runs.select("*", *[F.sum(column).over(inside).alias(f"{n}_inside") for n, column in sums.items()])
    summed = _with_carried(summed, group, carried)
    zero = F.lit(0)
    return summed.select(
        *runs.columns,
        *[(F.col(f"{n}_inside") + F.coalesce(f"{n}_carried", zero)).alias(n) for n in sums],
    )


def with_next(runs: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: the value of ``order`` in the group's next row, or NULL."""
    firsts = runs.groupBy(PART, *group).agg(F.min(order).alias("first"))
    after = F.lead("first").over(W.partitionBy(*group).orderBy(PART))
    carried = firsts.select(PART, *group, after.alias("first_after")).filter(F.col("first_after").isNotNull())
    inside = F.lead(order).over(W.partitionBy(PART, *group).orderBy(order))
    found = _with_carried(runs.withColumn("next_inside", inside), group, carried)
    return found.select(*runs.columns, F.coalesce("next_inside", "first_after").alias(name))
