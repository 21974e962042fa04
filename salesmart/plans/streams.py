"""Streaming jobs over a folder of star tables.

Facts are read as a stream of Parquet files; dimensions are static. Each job
runs until everything available has been processed (``availableNow``) and
returns the current result; the checkpoint and changelog live in a run
folder under the shared checkpoint folder, or under ``work`` when given, and
rerunning with the same ``work`` folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import load
from salesmart.schema import FACT_EXTRACT, FACT_SALES, FOREIGN_KEYS
from salesmart.session import run_folder
from salesmart.star import read_table
from salesmart.streaming import aggregates
from salesmart.streaming.changelog import table_stream


def _work(spark: SparkSession, work: str | None, label: str) -> str:
    return work or run_folder(spark, label)


def _facts(spark: SparkSession, folder: str, files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, folder, "fact_sales", FACT_SALES, files_per_trigger)


def streaming_rep_totals(
    spark: SparkSession, folder: str, work: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    work = _work(spark, work, "rep-totals")
    rep = read_table(spark, folder, "dim_sales_rep")
    facts = _facts(spark, folder, files_per_trigger)
    return aggregates.rep_totals(spark, facts, rep, f"{work}/state", f"{work}/checkpoint")


def streaming_quarterly_region_revenue(
    spark: SparkSession, folder: str, work: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    work = _work(spark, work, "quarterly")
    date = read_table(spark, folder, "dim_date")
    territory = read_table(spark, folder, "dim_territory")
    facts = _facts(spark, folder, files_per_trigger)
    return aggregates.quarterly_region_revenue(
        spark, facts, date, territory, f"{work}/state", f"{work}/checkpoint"
    )


def streaming_doctor_last_activity(
    spark: SparkSession, folder: str, work: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    work = _work(spark, work, "doctor-activity")
    date = read_table(spark, folder, "dim_date")
    facts = _facts(spark, folder, files_per_trigger)
    return aggregates.doctor_last_activity(spark, facts, date, f"{work}/state", f"{work}/checkpoint")


def streaming_batch_quality(
    spark: SparkSession, folder: str, work: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    work = _work(spark, work, "batch-quality")
    dims = {n: read_table(spark, folder, n) for n in set(FOREIGN_KEYS.values())}
    batch = table_stream(spark, folder, "fact_sales_batch", FACT_EXTRACT, files_per_trigger)
    return aggregates.batch_quality(spark, batch, dims, f"{work}/state", f"{work}/checkpoint")


def extract_stream(spark: SparkSession, folder: str, name: str, schema, files_per_trigger=None) -> DataFrame:
    """Stream an extract, keeping each row's stored position."""
    return load.with_stored_order(table_stream(spark, folder, name, schema, files_per_trigger))
