"""Global ranks, positions and exact percentiles without a one-task window.

``rank() OVER (ORDER BY x)`` with no partition moves every row into a single
task. These helpers range-partition the rows on the sort order instead, work
out each partition's local running total in parallel, and add the totals of
the partitions before it, which form a table with one row per partition and
so have a known size bound that is safe to broadcast.

Ranks and percentiles first reduce the input to its distinct values with a
count each, so a value shared by a third of all rows costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.session import run_folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    read it back, cutting its lineage.

    Used where one intermediate result feeds several branches of a plan, so
    the expensive input is computed once (a single job, where an eager
    ``checkpoint()`` computes its input twice) and a lost executor never
    forces the lineage before it to be recomputed. Nothing stays cached, so
    the next call reads its input afresh. The table goes when the session's
    driver exits.
    """
    spark = df.sparkSession
    path = run_folder(spark, "table")
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize` with aggregates over all rows, taken while they are
    written instead of in another pass."""
    seen = Observation()
    stored = materialize(df.observe(seen, *[column.alias(name) for name, column in metrics.items()]))
    return stored, seen.get


def _partition_count(df: DataFrame) -> int:
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(1, int(configured))


def running_total(
    df: DataFrame, order: list[Column], weight: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each
    row in ``order``, which must be a total order of ``df``."""
    ranged = (
        df.repartitionByRange(_partition_count(df), *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_w", weight.cast("long"))
    )
    # The range boundaries come from a sample; keeping the partitioned rows
    # makes the per-partition totals and the rows they offset agree.
    ranged = materialize(ranged)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.sum("_w").alias("_t"))
        .select(
            "_part",
            F.coalesce(
                F.sum("_t").over(
                    W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_offset"),
        )
    )
    local = F.coalesce(
        F.sum("_w").over(
            W.partitionBy("_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_w", "_local", "_offset")
    )


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, which
    should be a total order (ties get distinct, unspecified positions)."""
    placed = running_total(df, order, F.lit(1), "_before")
    return placed.withColumn(name, F.col("_before") + 1).drop("_before")


def _sort(value: str, descending: bool, nulls_first: bool) -> Column:
    v = F.col(value)
    if descending:
        return v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    return v.asc_nulls_first() if nulls_first else v.asc_nulls_last()


def rank_table(
    df: DataFrame, value: str, descending: bool = True, nulls_first: bool = True
) -> DataFrame:
    """The distinct values of ``value`` with ``_ties`` (rows holding the
    value) and ``_before`` (rows strictly before it in the order)."""
    ties = df.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    return running_total(ties, [_sort(value, descending, nulls_first)], F.col("_ties"), "_before")


def with_rank(
    df: DataFrame,
    value: str,
    name: str,
    descending: bool = True,
    nulls_first: bool = True,
    table: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: SQL ``RANK()`` of ``value`` over all rows of ``df``.

    Equal values share a rank and leave gaps after them. ``table`` may pass
    a :func:`rank_table` of ``df`` built with the same order.
    """
    table = rank_table(df, value, descending, nulls_first) if table is None else table
    ranks = table.select(F.col(value).alias("_rank_value"), (F.col("_before") + 1).alias(name))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_rank_value"))).drop("_rank_value")


def percentiles_from_rank_table(
    table: DataFrame,
    value: str,
    fractions: dict[str, float],
    descending: bool = True,
    nulls_first: bool = True,
) -> DataFrame:
    """One row of interpolated percentiles (``PERCENTILE_CONT``) of the
    non-NULL values, read off a :func:`rank_table` of the given order."""
    counts = table.agg(
        F.coalesce(F.sum(F.when(F.col(value).isNull(), F.col("_ties"))), F.lit(0)).alias("_nulls"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_ties"))).alias("_n"),
    )
    nulls_before = F.col("_nulls") if nulls_first else F.lit(0)
    # 0-based position of the value's first row in ascending non-NULL order
    if descending:
        start = F.col("_n") - (F.col("_before") - nulls_before) - F.col("_ties")
    else:
        start = F.col("_before") - nulls_before
    located = (
        table.filter(F.col(value).isNotNull())
        .crossJoin(F.broadcast(counts))
        .select(F.col(value).cast("double").alias("_v"), start.alias("_start"), "_ties", "_n")
    )
    aggs = []
    for name, q in fractions.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        for end, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("_start") <= pos) & (pos < F.col("_start") + F.col("_ties"))
            aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{name}_{end}"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_{name}_d"))
    row = located.agg(*aggs)
    return row.select(
        *[
            (
                F.col(f"_{name}_lo")
                + F.col(f"_{name}_d") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))
            ).alias(name)
            for name in fractions
        ]
    )


def exact_percentiles(df: DataFrame, value: str, fractions: dict[str, float]) -> DataFrame:
    """One row with a column per entry of ``fractions``: the linearly
    interpolated percentile (``PERCENTILE_CONT``) of the non-NULL values of
    ``value`` as double, or NULL when there are none."""
    values = df.select(F.col(value).cast("double").alias("_pv")).filter(F.col("_pv").isNotNull())
    table = rank_table(values, "_pv", descending=False, nulls_first=False)
    return percentiles_from_rank_table(table, "_pv", fractions, descending=False, nulls_first=False)
