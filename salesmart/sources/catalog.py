"""The SQL face of the star: tables and analytic views by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import PRIMARY_KEY, WAREHOUSE
from salesmart.sources.definitions import VIEWS, definitions


def create_star(spark: SparkSession, database: str, location: str) -> None:
    """Declare the six warehouse tables in ``database``, idempotently, as
    Parquet tables under ``location``. Existing tables are left as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in WAREHOUSE.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) "
            f"USING parquet LOCATION '{location.rstrip('/')}/{name}.parquet'"
        )


def load_star(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Add to each declared table the offered rows whose key it does not hold.

    Values are stored as they are given. A stored row never changes, so a
    second load of the same tables adds nothing; rows that share a new key
    all go in. Returns ``table_name`` and ``row_count``, the rows stored now.
    """
    for name, offered in tables.items():
        key, target = PRIMARY_KEY[name], f"{database}.{name}"
        stored = spark.table(target).select(F.col(key).alias("_stored"))
        new = offered.join(stored, F.col(key).eqNullSafe(F.col("_stored")), "left_anti")
        new.select(*WAREHOUSE[name].names).write.insertInto(target)
    return row_counts(spark, {name: f"{database}.{name}" for name in tables}, "table_name")


def register_views(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> None:
    """Register the star tables and the five analytic views in ``folder`` as
    temporary views, replacing those of the same names.

    Their definitions are stored, not their rows: every query reads the files
    that are there when it runs. Only a merge of corrections asks for
    registering again, as it writes a new version of the fact table.
    """
    for name, sql in definitions(spark, folder, as_of).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")


def row_counts(spark: SparkSession, names: dict[str, str], label: str) -> DataFrame:
    """One row per entry of ``names``: the entry, and the rows that SQL counts in what it names."""
    counts = [(label_of, spark.sql(f"SELECT count(*) FROM {name}").first()[0]) for label_of, name in names.items()]
    return spark.createDataFrame(counts, f"{label} string, row_count bigint")


def view_row_counts(spark: SparkSession) -> DataFrame:
    """The current number of rows of each registered view."""
    return row_counts(spark, {name: name for name in VIEWS}, "view_name")


def run_sql(spark: SparkSession, folder: str, query: str, as_of: dt.date | None = None) -> DataFrame:
    """Run ad hoc SQL over the star tables and the analytic views in ``folder``."""
    register_views(spark, folder, as_of)
    return spark.sql(query)
