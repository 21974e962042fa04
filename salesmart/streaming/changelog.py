"""Running aggregates kept current by Structured Streaming.

A streaming aggregation keeps its groups in the state store and, in update
mode, emits only the groups a micro-batch changed. Each micro-batch's
updates are written to ``<out>/batch=<id>``, replacing that folder if the
batch is re-run after a failure, so the changelog is exactly-once. The
current value of a group is its row from the latest batch, read with one
aggregation over the changelog.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a file or a folder of
    parts, and any ``<folder>/<name>-*.parquet`` beside it, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}-*.parquet}}")


def run_updates(
    aggregated: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    keys: list[str] | None = None,
    compact_every: int | None = None,
):
    """Run an update-mode streaming aggregation into the changelog at ``out``.

    With ``available_now`` the query processes everything available, in as
    many micro-batches as the source allows, and returns when done;
    otherwise the running query is returned. With ``keys`` and
    ``compact_every``, every that many micro-batches the current state is
    written as a snapshot, so readers never scan more than that many
    batches of changes.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            values = [c for c in updates.columns if c not in keys]
            compact(updates.sparkSession, out, keys, values, batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _snapshots(out: str) -> str:
    return f"{out.rstrip('/')}_snapshots"


def latest_snapshot(spark: SparkSession, out: str) -> int | None:
    """The last batch id folded into a snapshot of ``out``, if any."""
    try:
        row = spark.read.parquet(_snapshots(out)).agg(F.max("upto")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def compact(spark: SparkSession, out: str, keys: list[str], values: list[str], upto: int) -> None:
    """Write the state as of batch ``upto`` as a snapshot beside ``out``.
    Re-running it for the same batch replaces that snapshot."""
    state = current(spark, out, keys, values, upto=upto)
    state.write.mode("overwrite").parquet(f"{_snapshots(out)}/upto={upto}")


def current(
    spark: SparkSession, out: str, keys: list[str], values: list[str], upto: int | None = None
) -> DataFrame:
    """The latest emitted row of every group in the changelog at ``out``
    (up to batch ``upto`` when given): the newest snapshot, if any, plus the
    batches after it, which the ``batch`` partition filter selects."""
    snap = latest_snapshot(spark, out)
    if snap is not None and upto is not None and snap > upto:
        snap = None
    changes = spark.read.parquet(out)
    if upto is not None:
        changes = changes.filter(F.col(BATCH) <= upto)
    if snap is not None:
        base = spark.read.parquet(f"{_snapshots(out)}/upto={snap}").withColumn(BATCH, F.lit(snap))
        changes = changes.filter(F.col(BATCH) > snap).unionByName(
            base.select(*changes.columns)
        )
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
