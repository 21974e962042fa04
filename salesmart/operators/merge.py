"""Merge corrected and late sales into the stored facts by sale id.

The incremental load looks only at ids above its mark, so corrections of
stored sales and sales that arrive late never reach the warehouse. A merge
takes every valid offered sale: it replaces the stored one or is added. Only
the files that hold a replaced sale are written anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.operators.load import ORDER, LoadResult, flag_orphans, overflowing, to_warehouse_types
from salesmart.schema import FACT_SALES
from salesmart.sources.warehouse import Warehouse

QUARANTINE = "fact_quarantine"


def offered_sales(batch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per offered sale id, with the ``copies`` it came in and the
    ``reason`` it cannot be merged, NULL if it can.

    Rows without an id, or with one below 1, are left out. Equal rows count
    as one; an id whose rows differ in any column is a ``conflicting_id``,
    then come ``overflow`` and ``orphan``. Repeats are combined before they
    are shuffled, so an id may repeat any number of times.
    """
    columns = [c for c in batch.columns if c != ORDER]
    versions = batch.filter(F.col("sale_id") >= 1).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    sales = versions.groupBy("sale_id").agg(
        *[F.first(c).alias(c) for c in columns if c != "sale_id"],
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_copies").alias("copies"),
    )
    reason = (
        F.when(F.col("_versions") > 1, F.lit("conflicting_id"))
        .when(overflowing(batch), F.lit("overflow"))
        .when(F.col("_orphan"), F.lit("orphan"))
    )
    return flag_orphans(sales, dims).select(*columns, "copies", reason.alias("reason"))


def compared_with_stored(sales: DataFrame, stored: DataFrame) -> DataFrame:
    """``sales`` with the ``file`` that stores the same id (NULL: none) and
    whether all values are the ``same`` there."""
    lo, hi = sales.agg(F.min("sale_id"), F.max("sale_id")).first()
    found = stored.filter(F.col("sale_id").between(lo, hi)).select(
        "sale_id", F.struct(*FACT_SALES.names).alias("_stored"), F.col("_metadata.file_path").alias("file")
    )
    same = F.struct(*FACT_SALES.names).eqNullSafe(F.col("_stored"))
    return sales.join(found, "sale_id", "left").select(*FACT_SALES.names, "file", same.alias("same"))


def _new_quarantine(warehouse: Warehouse, rejected: DataFrame) -> DataFrame:
    """The rejected rows that no earlier run has set aside already."""
    if not warehouse.exists(QUARANTINE):
        return rejected
    return rejected.exceptAll(warehouse.quarantined(QUARANTINE).select(*rejected.columns))


def merge_facts(
    warehouse: Warehouse, batch: DataFrame, dims: dict[str, DataFrame], table: str = "fact_sales"
) -> LoadResult:
    """Merge ``batch`` into the stored facts; ``rows`` is the table afterwards.

    ``dispositions`` counts sales replaced, added and unchanged, and rows
    quarantined. Rows that cannot be merged go to the quarantine table with
    their reason, each once. Merging the same batch again changes nothing and
    writes nothing. A merge that stops leaves no trace for readers and is
    simply run again; while a load is unfinished no merge may start.
    """
    if warehouse.unfinished_mark(table) is not None:
        raise RuntimeError(f"a load of {table} has not finished: run it again before merging")
    offered = batch.count()
    sales = materialize(offered_sales(batch, dims))
    stored = warehouse.read(table)
    valid = to_warehouse_types(sales.filter(F.col("reason").isNull()), table)
    judged = materialize(compared_with_stored(valid, stored))
    changed = judged.filter(~F.col("same"))
    files = [r.file for r in changed.filter(F.col("file").isNotNull()).select("file").distinct().collect()]

    columns = [c for c in batch.columns if c != ORDER]
    reasons = sales.filter(F.col("reason").isNotNull()).select("sale_id", "reason")
    rejected = materialize(_new_quarantine(warehouse, batch.select(*columns).join(reasons, "sale_id")))
    counts = judged.agg(
        F.count_if(F.col("file").isNotNull() & ~F.col("same")).alias("replaced"),
        F.count_if(F.col("file").isNull()).alias("added"),
        F.count_if("same").alias("unchanged"),
    ).first().asDict()
    quarantined = sales.filter(F.col("reason").isNotNull()).agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]

    run_id = f"merge-{uuid.uuid4().hex}"
    writes = counts["replaced"] + counts["added"]
    if not rejected.isEmpty():
        warehouse.overwrite_partition(QUARANTINE, "run_id", run_id, rejected)
    if writes or not rejected.isEmpty():
        kept = stored.filter(F.col("_metadata.file_path").isin(files)).join(changed, "sale_id", "left_anti")
        rows = kept.select(*FACT_SALES.names).unionByName(changed.select(*FACT_SALES.names))
        # Sorted by id, so that the next merge touches few files again.
        rows = rows.repartitionByRange("sale_id").sortWithinPartitions("sale_id")
        warehouse.replace_files(table, run_id, rows if writes else None, files)
    return LoadResult(
        table, warehouse.read(table).select(*FACT_SALES.names), offered, writes, offered - writes - quarantined,
        {**counts, "quarantined": quarantined},
    )
