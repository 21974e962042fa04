"""Streaming ingest of extracts into the warehouse, exactly once.

Each micro-batch is loaded with ``foreachBatch``. The warehouse tables are
the state: an id or key already stored is never written again, so a
micro-batch re-run after a failure, or a restart from the checkpoint,
neither loses nor repeats rows. Quarantined rows go to a partition per
micro-batch that a re-run replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import load
from salesmart.schema import FACT_SALES, warehouse_schema
from salesmart.session import path_exists
from salesmart.sources.warehouse import Warehouse


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _warehouse_value(table: str = "fact_sales"):
    """The row's values in warehouse types, as one comparable struct."""
    fields = []
    for f in warehouse_schema(table).fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "decimal":
            c = F.round(c, f.dataType.scale)
        fields.append(c.cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def fact_batch_rows(
    rows: DataFrame, stored: DataFrame, dims: dict[str, DataFrame], mark: int
) -> DataFrame:
    """Dispositions of one micro-batch of fact rows.

    skipped: NULL id or id at or below ``mark``. quarantined: overflow, then
    orphan, then conflicting_id, a version of an id that differs from the
    version kept for it (the stored one, else the smallest valid version in
    this micro-batch). Of the rows equal to a new kept version, the first in
    stored order is loaded and the others are duplicates; rows equal to an
    already stored version are duplicates.
    """
    columns = [c for c in rows.columns if c != load.ORDER]
    above = F.col("sale_id").isNotNull() & (F.col("sale_id") > F.lit(mark))
    skipped = rows.filter(~above).select(
        *columns,
        F.lit("skipped").alias("disposition"),
        F.lit(None).cast("string").alias("reason"),
        load.ORDER,
    )
    checked = load.flag_orphans(rows.filter(above), dims)
    checked = checked.withColumn(
        "_bad",
        F.when(load.overflowing(rows), F.lit("overflow")).when(F.col("_orphan"), F.lit("orphan")),
    )
    checked = checked.withColumn("_value", F.when(F.col("_bad").isNull(), _warehouse_value()))
    picked = (
        checked.filter(F.col("_value").isNotNull())
        .groupBy("sale_id")
        .agg(F.min(F.struct(F.col("_value").alias("v"), F.col(load.ORDER).alias("o"))).alias("_pick"))
    )
    stored_values = stored.select(
        "sale_id", F.struct(*[F.col(c) for c in FACT_SALES.names]).alias("_stored")
    )
    joined = checked.join(picked.join(stored_values, "sale_id", "left"), "sale_id", "left")
    kept = F.coalesce(F.col("_stored"), F.col("_pick.v"))
    differs = F.col("_value") != kept
    judged = joined.select(
        *columns,
        F.when(F.col("_bad").isNotNull() | differs, F.lit("quarantined"))
        .when(F.col("_stored").isNotNull(), F.lit("duplicate"))
        .when(F.col(load.ORDER) == F.col("_pick.o"), F.lit("loaded"))
        .otherwise(F.lit("duplicate"))
        .alias("disposition"),
        F.when(F.col("_bad").isNotNull(), F.col("_bad"))
        .when(differs, F.lit("conflicting_id"))
        .cast("string")
        .alias("reason"),
        load.ORDER,
    )
    return judged.unionByName(skipped)


#: The name streamed loads have in the load log. Their micro-batches are
#: visible as they land, so they do not count as unfinished loads of the table.
STREAMED_FACTS = "fact_sales stream"


def ingest_facts(
    spark: SparkSession,
    stream: DataFrame,
    warehouse: Warehouse,
    dims: dict[str, DataFrame],
    load_id: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append each new valid sale of a streamed fact extract once.

    The id mark is fixed when the stream first starts and recorded under
    ``load_id``, so a restart keeps it even though the table has grown.
    """
    mark = warehouse.recorded_mark(load_id)
    if mark is None:
        mark = load.current_mark(warehouse)
        warehouse.record_intent(load_id, STREAMED_FACTS, mark)
    stream = stream if load.ORDER in stream.columns else load.with_stored_order(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only ids that this micro-batch offers can matter, so only their range is read.
        first, last = batch.agg(F.min("sale_id"), F.max("sale_id")).first()
        stored = warehouse.read("fact_sales").filter(
            (F.col("sale_id") > F.lit(mark)) & F.col("sale_id").between(first, last)
        )
        result = load.materialize(fact_batch_rows(batch, stored, dims, mark))
        columns = [c for c in result.columns if c not in ("disposition", "reason", load.ORDER)]
        quarantined = result.filter(F.col("disposition") == "quarantined").select(*columns, "reason")
        run_id = f"{load_id}-batch-{batch_id}"
        warehouse.overwrite_partition("fact_quarantine", "run_id", run_id, quarantined)
        loaded = load.to_warehouse_types(result.filter(F.col("disposition") == "loaded"), "fact_sales")
        warehouse.append("fact_sales", loaded)
        warehouse.record_commit(load_id, STREAMED_FACTS, mark, run_id)

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def ingested_facts(warehouse: Warehouse, load_id: str) -> DataFrame:
    """The rows the stream ``load_id`` has appended: ids above its mark."""
    mark = warehouse.recorded_mark(load_id)
    return warehouse.read("fact_sales").filter(F.col("sale_id") > F.lit(mark))


def ingest_doctors(
    spark: SparkSession,
    stream: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    checkpoint: str,
    available_now: bool = True,
    table: str = "dim_doctor",
):
    """Insert-only ingest of a streamed dimension extract with quarantine.

    The files of the dimension when the stream first starts are recorded,
    so the inserted rows are those in files written since.
    """
    _record_start_files(warehouse, load_id, table)
    stream = stream if load.ORDER in stream.columns else load.with_stored_order(stream)
    columns = warehouse_schema(table).names

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = load.materialize(
            load.dimension_dispositions(warehouse.read(table), batch).select(
                *columns, "disposition", "reason"
            )
        )
        quarantined = result.filter(F.col("disposition") == "quarantined").select(*columns, "reason")
        run_id = f"{load_id}-batch-{batch_id}"
        warehouse.overwrite_partition(f"{table}_quarantine", "run_id", run_id, quarantined)
        loaded = load.to_warehouse_types(result.filter(F.col("disposition") == "loaded"), table)
        warehouse.append(table, loaded)
        warehouse.record_commit(load_id, f"{table} stream", 0, run_id)

    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _start_files_path(warehouse: Warehouse, load_id: str) -> str:
    return f"{warehouse.root.rstrip('/')}/_loads/{load_id}/start_files"


def _record_start_files(warehouse: Warehouse, load_id: str, table: str) -> None:
    """Record, once per load, which files the dimension had at the start."""
    spark = warehouse.spark
    path = _start_files_path(warehouse, load_id)
    if path_exists(spark, path):
        return
    if warehouse.exists(table):
        files = spark.read.parquet(warehouse.path(table)).select(
            F.col("_metadata.file_path").alias("file")
        ).distinct()
    else:
        files = spark.createDataFrame([], "file string")
    files.coalesce(1).write.mode("overwrite").json(path)


def ingested_rows(warehouse: Warehouse, load_id: str, table: str = "dim_doctor") -> DataFrame:
    """Rows of ``table`` in files written after the stream started."""
    spark = warehouse.spark
    start = spark.read.schema("file string").json(_start_files_path(warehouse, load_id)).select(
        F.col("file").alias("_file")
    )
    rows = spark.read.parquet(warehouse.path(table)).withColumn("_file", F.col("_metadata.file_path"))
    return rows.join(F.broadcast(start), "_file", "left_anti").drop("_file")
