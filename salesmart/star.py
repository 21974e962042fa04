"""The star: five dimensions and the sales fact, read from Parquet.

Every operator takes DataFrames, so a star can come from files, from
catalog tables or from frames built in a test. Reading is lazy; only file
footers are touched until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import ALL_TABLES, STAR_TABLES
from salesmart.sources.warehouse import Warehouse


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files).

    Facts are read as the last committed load or merge left them, so every
    report sees a run's facts when its quarantine appears, and not before.
    """
    if name == "fact_sales":
        return Warehouse(spark, folder).published(name)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    dim_date: DataFrame
    dim_sales_rep: DataFrame
    dim_doctor: DataFrame
    dim_product: DataFrame
    dim_territory: DataFrame
    fact_sales: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(**{name: read_table(spark, folder, name) for name in STAR_TABLES})

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def register(self) -> None:
        """Expose the six tables to SQL under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def read_all(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star tables plus the two offered batches."""
    return {name: read_table(spark, folder, name) for name in ALL_TABLES}
