"""A warehouse folder: one Parquet dataset per table plus a load log.

Tables live at ``<root>/<table>.parquet`` (a folder of part files), the
same naming the readers in :mod:`salesmart.star` use, so every report can
run on a warehouse folder. Appends add part files. Loads of offered batches
record their intent (the id mark fixed before writing) and their completion
under ``<root>/_loads/<load_id>/``, which is what makes a stopped load
restartable without loading a row twice. Completion is also what publishes a
run: :meth:`Warehouse.published` and :meth:`Warehouse.quarantined` show a run's
facts and its quarantined rows from the same commit record on.

A merge changes stored rows, so it writes the files that hold them anew, under
``_merges/<run_id>`` in the table's own folder, and then records which files
those replace. Readers leave the replaced files out. Nothing is deleted: who
read the table before goes on reading it as it was. As the record lies in the
table's folder, a table that is restored or replaced as a whole brings its own.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schema import warehouse_schema
from salesmart.session import path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("mark", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("recorded", T.LongType()),
    ]
)

#: One row per file that a merge replaced, and one without a file per merge.
MERGE_SCHEMA = "run_id string, file string, has_rows boolean"


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """The stored rows, those of unfinished loads too; an empty frame of
        the warehouse schema when the table has not been written yet."""
        if not self.exists(table):
            return self.spark.createDataFrame([], warehouse_schema(table))
        return self._current_files(table)

    def _current_files(self, table: str) -> DataFrame:
        """The rows of all files but those that a merge replaced."""
        log = self._merges(table)
        merged = sorted({self._merge_path(table, r.run_id, "rows") for r in log if r.has_rows})
        rows = self.spark.read.parquet(self.path(table), *merged)
        replaced = [r.file for r in log if r.file]
        # Spark leaves files out by this filter before it opens them.
        return rows.filter(~F.col("_metadata.file_path").isin(replaced)) if replaced else rows

    def select_sql(self, table: str) -> str:
        """SQL that reads the table's current files, those appended later too."""
        log = self._merges(table)
        merged = sorted({self._merge_path(table, r.run_id, "rows") for r in log if r.has_rows})
        replaced = ", ".join(f"'{r.file}'" for r in log if r.file)
        where = f" WHERE _metadata.file_path NOT IN ({replaced})" if replaced else ""
        columns = ", ".join(warehouse_schema(table).names)
        return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`{where}" for p in [self.path(table), *merged])

    def append(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(table))

    def overwrite_partition(self, table: str, column: str, value: str, rows: DataFrame) -> None:
        """Replace one ``column=value`` partition of a partitioned table."""
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/{column}={value}")

    def published(self, table: str = "fact_sales") -> DataFrame:
        """The stored rows without those of a load that has not committed.

        Such a load writes only ids above the mark it recorded, so one pushed
        down comparison hides it. A later load of the table takes over rows
        that a run left behind.
        """
        rows, mark = self._current_files(table), self.unfinished_mark(table)
        return rows if mark is None else rows.filter(F.col("sale_id") <= F.lit(mark))

    def quarantined(self, table: str) -> DataFrame:
        """The quarantined rows of every committed run, with its ``run_id``."""
        committed = self._log("committed").select("run_id")
        merged = self.spark.createDataFrame([(r.run_id,) for r in self._merges("fact_sales")], "run_id string")
        committed = committed.unionByName(merged).distinct()
        return self.spark.read.parquet(self.path(table)).join(committed, "run_id", "left_semi")

    # merges ---------------------------------------------------------------

    def _merge_path(self, table: str, run_id: str, part: str) -> str:
        return f"{self.path(table)}/_merges/{run_id}/{part}"

    def _merges(self, table: str) -> list:
        """The record of every merge into ``table``: a row per replaced file."""
        path = self._merge_path(table, "*", "replaced")
        return self._json(path, MERGE_SCHEMA).collect() if path_exists(self.spark, path) else []

    def replace_files(self, table: str, run_id: str, rows: DataFrame | None, files: list[str]) -> None:
        """Let ``rows`` take the place of ``files``, all at once: readers see
        neither the rows nor the run's quarantine before the record is there."""
        if rows is not None:
            rows.write.parquet(self._merge_path(table, run_id, "rows"))
        record = [(run_id, file, rows is not None) for file in [None, *files]]
        self.spark.createDataFrame(record, MERGE_SCHEMA).coalesce(1).write.json(
            self._merge_path(table, run_id, "replaced")
        )

    # load log -----------------------------------------------------------

    def _log_path(self, load_id: str, entry: str) -> str:
        return f"{self.root.rstrip('/')}/_loads/{load_id}/{entry}"

    def _log(self, entry: str) -> DataFrame:
        """That entry of every load; no rows when there is none."""
        path = self._log_path("*", entry)
        if path_exists(self.spark, path):
            return self._json(path, LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def _json(self, path: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).json(path)

    def unfinished_mark(self, table: str) -> int | None:
        """The mark of the latest load of ``table`` if it has not committed."""
        if not path_exists(self.spark, self._log_path("*", "intent")):
            return None
        last = self._log("intent").filter(F.col("table_name") == table).orderBy(F.desc("recorded")).first()
        return last.mark if last and self.unfinished_run(last.load_id) else None

    def record_intent(self, load_id: str, table: str, mark: int) -> str:
        """Record the id mark of a new run of a load before any of its rows
        are written; returns the run's id."""
        run_id = f"run-{uuid.uuid4().hex}"
        row = self.spark.createDataFrame([(load_id, table, mark, run_id, time.time_ns())], LOG_SCHEMA)
        row.coalesce(1).write.mode("overwrite").json(self._log_path(load_id, "intent"))
        return run_id

    def _log_entry(self, load_id: str, entry: str):
        path = self._log_path(load_id, entry)
        return self._json(path, LOG_SCHEMA).first() if path_exists(self.spark, path) else None

    def recorded_mark(self, load_id: str) -> int | None:
        row = self._log_entry(load_id, "intent")
        return None if row is None else row.mark

    def unfinished_run(self, load_id: str):
        """The (mark, run_id) of the load's latest run when it started but
        never committed, else None."""
        intent = self._log_entry(load_id, "intent")
        if intent is None:
            return None
        commits = self._log("committed").filter(F.col("run_id") == intent.run_id)
        return (intent.mark, intent.run_id) if commits.isEmpty() else None

    def record_commit(self, load_id: str, table: str, mark: int, run_id: str | None = None) -> None:
        """Record a finished run of a load with the table's id mark after it;
        the records of earlier runs stay."""
        row = self.spark.createDataFrame([(load_id, table, mark, run_id, time.time_ns())], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").json(self._log_path(load_id, "committed"))

    def committed_mark(self, table: str) -> int | None:
        """The largest id mark recorded by a committed load of ``table``."""
        return self._log("committed").filter(F.col("table_name") == table).agg(F.max("mark")).first()[0]


def copy_tables(spark: SparkSession, source: dict[str, DataFrame], warehouse: Warehouse) -> None:
    """Write each frame as the warehouse table of its name, in warehouse types."""
    for name, df in source.items():
        schema = warehouse_schema(name)
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
            "overwrite"
        ).parquet(warehouse.path(name))
