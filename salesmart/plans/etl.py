"""Load jobs: a warehouse folder is loaded from a folder of extracts.

``etl_full_run`` loads the five dimensions insert-only, then the facts above
the id mark, each table committing on its own and stopping at the first
table that fails. The quarantine jobs load a batch without failing it,
setting bad rows aside with a reason.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import history, load, merge
from salesmart.schema import FACT_EXTRACT, FOREIGN_KEYS, warehouse_schema
from salesmart.sources.csv import CsvHeaderMismatch, read_csv
from salesmart.sources.warehouse import Warehouse

UNREADABLE = (PySparkException, Py4JJavaError, CsvHeaderMismatch)

DIMENSION_ORDER = ("dim_date", "dim_sales_rep", "dim_doctor", "dim_product", "dim_territory")
LOAD_ORDER = DIMENSION_ORDER + ("fact_sales",)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


def extract_schema(table: str) -> T.StructType:
    return FACT_EXTRACT if table == "fact_sales" else warehouse_schema(table)


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one extract (Parquet, or headed CSV when ``path`` ends in .csv)
    with the extract's schema, binding columns by name, keeping each row's
    stored position for first-row-wins rules."""
    schema = extract_schema(table)
    if path.endswith(".csv"):
        raw = load.with_stored_order(read_csv(spark, path, schema))
    else:
        raw = load.with_stored_order(spark.read.parquet(path))
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], load.ORDER)


def load_id_for(path: str, table: str) -> str:
    """A stable id for loading one extract into one table, so a rerun of a
    stopped load finds the mark it recorded."""
    return hashlib.sha1(f"{table}|{path}".encode()).hexdigest()[:16]


def dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.read(name) for name in set(FOREIGN_KEYS.values())}


def _rows_in(spark: SparkSession, path: str) -> int | None:
    """The rows of an extract whatever its fields hold; None if it cannot be read."""
    try:
        if path.endswith(".csv"):
            return spark.read.options(header=True, multiLine=True, escape='"').csv(path).count()
        return spark.read.parquet(path).count()
    except UNREADABLE:
        return None


def _load_table(warehouse: Warehouse, table: str, extract: str) -> load.LoadResult:
    offered = read_extract(warehouse.spark, extract, table)
    if table != "fact_sales":
        return load.load_dimension(warehouse, table, offered)
    return load.load_facts_incremental(
        warehouse, offered, dimensions(warehouse), load_id=load_id_for(extract, table)
    )


def etl_full_run(
    spark: SparkSession, warehouse_root: str, extracts: dict[str, str]
) -> DataFrame:
    """Load every table of LOAD_ORDER from ``extracts`` (table -> path) into
    the warehouse at ``warehouse_root``; one status row per table.

    An extract with a missing header, a field that does not parse or no file
    at all makes its table ``failed``, like rows that break a rule. The
    reason is logged."""
    warehouse = Warehouse(spark, warehouse_root)
    statuses = []
    stopped = False
    for table in LOAD_ORDER:
        if stopped:
            statuses.append((table, "not_run", None, 0))
            continue
        extract = extracts[table]
        try:
            result = _load_table(warehouse, table, extract)
            statuses.append((table, result.status, result.offered, result.loaded))
            stopped = result.status == "failed"
        except UNREADABLE as error:
            logging.getLogger(__name__).error("loading %s from %s failed: %s", table, extract, error)
            statuses.append((table, "failed", _rows_in(spark, extract), 0))
            stopped = True
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


AUDIT_SCHEMA = (
    "table_name string, rows_read bigint, rows_loaded bigint, rows_skipped bigint, "
    "rows_duplicate bigint, rows_quarantined bigint, rows_after bigint"
)


def load_audit(spark: SparkSession, warehouse_root: str, extracts: dict[str, str]) -> DataFrame:
    """Load every table of LOAD_ORDER tolerantly and account for every
    offered row: it is loaded, skipped as stored, a duplicate, or quarantined
    with a reason. Facts are checked against the dimensions as just loaded."""
    warehouse = Warehouse(spark, warehouse_root)
    rows = []
    for table in LOAD_ORDER:
        offered, load_id = read_extract(spark, extracts[table], table), load_id_for(extracts[table], table)
        if table == "fact_sales":
            result = load.load_fact_batch(warehouse, offered, dimensions(warehouse), load_id)
        else:
            result = load.load_dimension_batch(warehouse, offered, load_id, table)
        counts = [result.dispositions[d] for d in load.DISPOSITIONS]
        rows.append((table, result.offered, *counts, warehouse.read(table).count()))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def load_dimension(spark: SparkSession, warehouse_root: str, table: str, extract: str) -> DataFrame:
    """Strict insert-only load of one dimension; returns the inserted rows."""
    warehouse = Warehouse(spark, warehouse_root)
    return load.load_dimension(warehouse, table, read_extract(spark, extract, table)).rows


def load_facts_incremental(spark: SparkSession, warehouse_root: str, extract: str) -> DataFrame:
    """Strict load of a fact extract above the mark; returns the appended rows."""
    warehouse = Warehouse(spark, warehouse_root)
    offered = read_extract(spark, extract, "fact_sales")
    return load.load_facts_incremental(
        warehouse, offered, dimensions(warehouse), load_id=load_id_for(extract, "fact_sales")
    ).rows


def fact_batch_quarantine(spark: SparkSession, warehouse_root: str, extract: str) -> DataFrame:
    """Quarantine load of a fact extract; returns every row with its disposition."""
    warehouse = Warehouse(spark, warehouse_root)
    offered = read_extract(spark, extract, "fact_sales")
    result = load.load_fact_batch(
        warehouse, offered, dimensions(warehouse), load_id_for(extract, "fact_sales")
    )
    return result.rows


def doctor_batch_quarantine(spark: SparkSession, warehouse_root: str, extract: str) -> DataFrame:
    """Quarantine load of a doctor extract; returns every row with its disposition."""
    warehouse = Warehouse(spark, warehouse_root)
    offered = read_extract(spark, extract, "dim_doctor")
    return load.load_dimension_batch(warehouse, offered, load_id_for(extract, "dim_doctor")).rows


def resume_fact_load(spark: SparkSession, warehouse_root: str, extract: str) -> DataFrame:
    """Rerun a fact quarantine load that may have stopped midway; returns the
    whole fact table afterwards."""
    fact_batch_quarantine(spark, warehouse_root, extract)
    return Warehouse(spark, warehouse_root).read("fact_sales")


def fact_corrections_merge(spark: SparkSession, warehouse_root: str, extract: str) -> DataFrame:
    """Merge a fact extract by sale id, so that corrected and late sales
    arrive; returns the whole fact table afterwards. The counts are logged."""
    warehouse = Warehouse(spark, warehouse_root)
    result = merge.merge_facts(warehouse, read_extract(spark, extract, "fact_sales"), dimensions(warehouse))
    logging.getLogger(__name__).info("merged %s: %s", extract, result.dispositions)
    return result.rows


def doctor_history(
    spark: SparkSession, warehouse_root: str, extract: str, load_date: dt.date | None = None
) -> DataFrame:
    """Take a doctor extract into the history of doctors; returns all versions.
    It takes effect on ``load_date``, by default the day after the calendar ends."""
    warehouse = Warehouse(spark, warehouse_root)
    load_date = load_date or warehouse.read("dim_date").agg(F.date_add(F.max("date"), 1)).first()[0]
    offered = read_extract(spark, extract, "dim_doctor")
    return history.record_doctors(warehouse, offered, load_date, load_id_for(extract, history.TABLE))
