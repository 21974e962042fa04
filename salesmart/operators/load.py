"""Loading offered extracts into the warehouse.

Dimensions are insert-only: an offered key that is already stored is
skipped, whatever its values. Facts are append-only above a high-water mark
of ``sale_id``. Two styles are offered:

* strict loads (:func:`load_dimension`, :func:`load_facts_incremental`)
  validate the whole batch and write nothing when any new row is bad;
* quarantine loads (:func:`load_dimension_batch`, :func:`load_fact_batch`)
  give every offered row a disposition, write the good rows and set the bad
  ones aside with a reason.

Every decision is a join or an aggregate keyed by the table key, so repeated
keys are resolved by aggregation (map-side combined) rather than by
gathering a key's rows in one task. The rows to write are fixed in the
checkpoint folder before the append, so the returned frame never re-reads
the table it has just changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.ordering import materialize, materialize_counted
from salesmart.operators.quality import high_water_mark, overflows
from salesmart.schema import (
    FACT_SALES,
    FOREIGN_KEYS,
    NUMERIC_TYPE,
    PRIMARY_KEY,
    REQUIRED,
    STRING_WIDTH,
    warehouse_schema,
)
from salesmart.sources.warehouse import Warehouse

ORDER = "_order"


@dataclass
class LoadResult:
    """What a load did: the rows it wrote (or, for quarantine loads, every
    offered row with its disposition) and the counts for the audit."""

    table: str
    rows: DataFrame
    offered: int
    loaded: int
    skipped: int = 0
    dispositions: dict[str, int] = field(default_factory=dict)
    status: str = "loaded"
    problems: dict[str, int] = field(default_factory=dict)


def _rejected(warehouse: Warehouse, table: str, offered: int, problems: dict[str, int]) -> LoadResult:
    empty = warehouse.spark.createDataFrame([], warehouse_schema(table))
    return LoadResult(table, empty, offered, 0, 0, status="failed", problems=problems)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_order``, the row's place in the stored extract: file path and
    row index for Parquet; file path, start of the block and row id, which
    grows within a block, for other files; else the partition-ordered row id."""
    path, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    for file, block, row in (
        (path, F.lit(0).cast("long"), F.col("_metadata.row_index")),
        (path, start, row_id),
    ):
        try:
            return df.withColumn(ORDER, F.struct(file.alias("file"), block.alias("block"), row.alias("row")))
        except AnalysisException:
            continue
    nowhere = F.lit("").alias("file"), F.lit(0).cast("long").alias("block")
    return df.withColumn(ORDER, F.struct(*nowhere, row_id.alias("row")))


def _ensure_order(df: DataFrame) -> DataFrame:
    return df if ORDER in df.columns else with_stored_order(df)


def to_warehouse_types(df: DataFrame, table: str) -> DataFrame:
    """Select the warehouse columns by name, in warehouse order and types.
    Money is rounded to cents half away from zero before the cast."""
    cols = []
    for f in warehouse_schema(table).fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = F.round(c, f.dataType.scale)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def too_long(df: DataFrame) -> Column:
    """True where any string column is longer than its warehouse width."""
    checks = [
        F.coalesce(F.length(f.name) > STRING_WIDTH[f.name], F.lit(False))
        for f in df.schema.fields
        if f.name in STRING_WIDTH and isinstance(f.dataType, T.StringType)
    ]
    return _any(checks)


def overflowing(df: DataFrame) -> Column:
    """True where any numeric column does not fit its warehouse type."""
    checks = [
        overflows(F.col(f.name), f.dataType, NUMERIC_TYPE[f.name])
        for f in df.schema.fields
        if f.name in NUMERIC_TYPE
    ]
    return _any(checks)


def _first_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The first row of each key in stored order, found by aggregation."""
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(ORDER)).alias("_row")
    )
    return picked.select("_row.*")


# dimensions -------------------------------------------------------------


def load_dimension(warehouse: Warehouse, table: str, offered: DataFrame) -> LoadResult:
    """Insert offered rows whose key is not stored yet; strict.

    Fails (status ``failed``), writing nothing, when an offered row has a
    NULL key, a NULL in another required column or an over-long string. A
    key offered twice keeps its first row in stored order.
    """
    key = PRIMARY_KEY[table]
    columns = [f.name for f in warehouse_schema(table).fields]
    offered = _ensure_order(offered)
    checks = {
        "null_key": F.col(key).isNull(),
        **{f"null_{name}": F.col(name).isNull() for name in REQUIRED.get(table, ())},
        "too_long": too_long(offered),
    }
    counts = offered.agg(
        F.count(F.lit(1)).alias("offered"), *[F.count_if(bad).alias(name) for name, bad in checks.items()]
    ).first()
    problems = {name: counts[name] for name in checks if counts[name]}
    if problems:
        return _rejected(warehouse, table, counts["offered"], problems)
    stored = warehouse.read(table).select(key)
    new = offered.join(stored, key, "left_anti")
    inserted = materialize(to_warehouse_types(_first_per_key(new, key, columns), table))
    loaded = inserted.count()
    if loaded:
        warehouse.append(table, inserted)
    return LoadResult(table, inserted, counts["offered"], loaded, counts["offered"] - loaded)


DISPOSITIONS = ("loaded", "skipped", "duplicate", "quarantined")


def _judged(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """``rows`` stored, and the number of them with each disposition."""
    counts = {name: F.count_if(F.col("disposition") == name) for name in DISPOSITIONS}
    return materialize_counted(rows, **counts, **metrics)


def dimension_dispositions(stored: DataFrame, offered: DataFrame, table: str = "dim_doctor") -> DataFrame:
    """Every offered row with disposition and reason: quarantined (null_key,
    NULL in another required column, too_long), skipped (key stored), loaded
    (first valid row of a new key in stored order) or duplicate (a later one)."""
    key = PRIMARY_KEY[table]
    offered = _ensure_order(offered)
    reason = F.when(F.col(key).isNull(), F.lit("null_key"))
    for name in REQUIRED.get(table, ()):
        reason = reason.when(F.col(name).isNull(), F.lit(f"null_{name}"))
    flagged = offered.withColumn("reason", reason.when(too_long(offered), F.lit("too_long")))
    # quarantined rows (NULL keys among them) never enter the joins
    quarantined = flagged.filter(F.col("reason").isNotNull()).select(
        *offered.columns, "reason", F.lit("quarantined").alias("disposition")
    )
    valid = flagged.filter(F.col("reason").isNull())
    known = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    marked = valid.join(known, key, "left")
    firsts = marked.filter(F.col("_stored").isNull()).groupBy(key).agg(F.min(ORDER).alias("_first"))
    judged = marked.join(firsts, key, "left").select(
        *offered.columns,
        "reason",
        F.when(F.col("_stored"), F.lit("skipped"))
        .when(F.col(ORDER) == F.col("_first"), F.lit("loaded"))
        .otherwise(F.lit("duplicate"))
        .alias("disposition"),
    )
    return judged.unionByName(quarantined)


def load_dimension_batch(
    warehouse: Warehouse, offered: DataFrame, load_id: str, table: str = "dim_doctor"
) -> LoadResult:
    """Quarantine load of a dimension batch: append the loaded rows to the
    dimension and write quarantined rows with their reason to
    ``<table>_quarantine`` under this run's own partition. A rerun after a
    stop takes over the stopped run's partition; finished runs keep theirs."""
    columns = warehouse_schema(table).names
    result = dimension_dispositions(warehouse.read(table), offered, table)
    result, counts = _judged(result.select(*columns, "disposition", "reason", ORDER))
    unfinished = warehouse.unfinished_run(load_id)
    run_id = unfinished[1] if unfinished else warehouse.record_intent(load_id, table, 0)
    quarantined = result.filter(F.col("disposition") == "quarantined").select(*columns, "reason")
    warehouse.overwrite_partition(f"{table}_quarantine", "run_id", run_id, quarantined)
    loaded = to_warehouse_types(result.filter(F.col("disposition") == "loaded"), table)
    warehouse.append(table, loaded)
    warehouse.record_commit(load_id, table, 0, run_id)
    return LoadResult(
        table,
        result.orderBy(ORDER).drop(ORDER),
        sum(counts.values()),
        counts["loaded"],
        counts["skipped"],
        counts,
    )


# facts ------------------------------------------------------------------


def fact_mark(warehouse: Warehouse, load_id: str | None, table: str) -> tuple[int, str | None]:
    """(mark, run id) of the load's unfinished run, else the current largest
    sale id and no run id."""
    unfinished = None if load_id is None else warehouse.unfinished_run(load_id)
    return unfinished or (current_mark(warehouse, table), None)


def current_mark(warehouse: Warehouse, table: str = "fact_sales") -> int:
    """The largest stored sale id, or 0.

    Ids only grow, so the scan is limited to ids from the mark on that the
    last committed load recorded: the filter reaches the Parquet reader, which
    skips every row group whose statistics lie below it. If no such id is
    stored, the table was restored to an earlier state and is scanned whole.
    """
    known = warehouse.committed_mark(table)
    facts = warehouse.read(table)
    if known is not None:
        newest = facts.filter(F.col("sale_id") >= F.lit(known)).agg(F.max("sale_id")).first()[0]
        if newest is not None:
            return newest
    return high_water_mark(facts).first()["mark"]


def _mark_after(mark: int, appended: DataFrame) -> int:
    top = appended.agg(F.max("sale_id")).first()[0]
    return mark if top is None else max(mark, top)


def flag_orphans(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan``: true where a non-NULL foreign key has no dimension row."""
    flags = []
    for column, dim_name in FOREIGN_KEYS.items():
        keys = (
            dims[dim_name]
            .select(F.col(PRIMARY_KEY[dim_name]).alias(column))
            .filter(F.col(column).isNotNull())
            .distinct()
            .withColumn(f"_has_{column}", F.lit(True))
        )
        rows = rows.join(keys, column, "left")
        flags.append(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull())
    return rows.withColumn("_orphan", _any(flags)).drop(
        *[f"_has_{c}" for c in FOREIGN_KEYS]
    )


def fact_dispositions(batch: DataFrame, dims: dict[str, DataFrame], mark: int) -> DataFrame:
    """Every batch row with disposition and reason.

    skipped: NULL id or id at or below ``mark``. Above the mark, checked in
    order: conflicting_id (another row with the id differs in some column),
    overflow (a value does not fit its warehouse type), orphan (a foreign key
    without its dimension row); these are quarantined. Rows passing all
    checks are loaded, one per set of exact repeats; the other copies are
    duplicates. Skipped rows never enter the joins, so NULL or old ids are
    not shuffled.
    """
    batch = _ensure_order(batch)
    columns = [c for c in batch.columns if c != ORDER]
    above = F.col("sale_id").isNotNull() & (F.col("sale_id") > F.lit(mark))
    skipped = batch.filter(~above | F.col("sale_id").isNull()).select(
        *columns,
        F.lit("skipped").alias("disposition"),
        F.lit(None).cast("string").alias("reason"),
        ORDER,
    )
    new = batch.filter(above)
    values = F.struct(*[F.col(c) for c in columns])
    per_id = (
        new.groupBy("sale_id")
        .agg(
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
            F.min(ORDER).alias("_first"),
        )
        .select(
            "sale_id",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
            "_first",
        )
    )
    checked = flag_orphans(new.join(per_id, "sale_id"), dims)
    reason = (
        F.when(F.col("_conflict"), F.lit("conflicting_id"))
        .when(overflowing(batch), F.lit("overflow"))
        .when(F.col("_orphan"), F.lit("orphan"))
    )
    disposition = (
        F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .when(F.col(ORDER) == F.col("_first"), F.lit("loaded"))
        .otherwise(F.lit("duplicate"))
    )
    judged = (
        checked.withColumn("reason", reason.cast("string"))
        .withColumn("disposition", disposition)
        .select(*columns, "disposition", "reason", ORDER)
    )
    return judged.unionByName(skipped)


def load_fact_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    dims: dict[str, DataFrame],
    load_id: str,
    table: str = "fact_sales",
) -> LoadResult:
    """Quarantine load of a fact batch, restartable.

    The mark is recorded under ``load_id`` before any row is written. A
    rerun with the same ``load_id`` reuses that mark, finds the rows a
    stopped run already appended (ids above the mark are written only by
    this load) and appends only the missing ones; the stopped run's quarantine
    partition is rewritten whole, while finished runs keep theirs. The commit
    record, written last, publishes the facts and the quarantine together.
    """
    mark, run_id = fact_mark(warehouse, load_id, table)
    top = F.max(F.when(F.col("disposition") == "loaded", F.col("sale_id")))
    result, counts = _judged(fact_dispositions(batch, dims, mark), top=top)
    top = counts.pop("top")
    run_id = run_id or warehouse.record_intent(load_id, table, mark)
    columns = [c for c in result.columns if c not in ("disposition", "reason", ORDER)]
    quarantined = result.filter(F.col("disposition") == "quarantined").select(*columns, "reason")
    warehouse.overwrite_partition("fact_quarantine", "run_id", run_id, quarantined)
    loaded = to_warehouse_types(result.filter(F.col("disposition") == "loaded"), table)
    written = warehouse.read(table).select("sale_id").filter(F.col("sale_id") > F.lit(mark))
    missing = materialize(loaded.join(written, "sale_id", "left_anti").select(*FACT_SALES.names))
    warehouse.append(table, missing)
    warehouse.record_commit(load_id, table, mark if top is None else max(mark, top), run_id)
    return LoadResult(
        table,
        result.orderBy(ORDER).drop(ORDER),
        sum(counts.values()),
        counts["loaded"],
        counts["skipped"],
        counts,
    )


def load_facts_incremental(
    warehouse: Warehouse,
    batch: DataFrame,
    dims: dict[str, DataFrame],
    table: str = "fact_sales",
    load_id: str | None = None,
) -> LoadResult:
    """Append offered rows with ids strictly above the stored maximum; strict.

    Rows with a NULL id or an id at or below the mark are skipped and
    counted. The load fails (status ``failed``), writing nothing, when a
    candidate id repeats, a foreign key is orphaned or a value does
    not fit its warehouse type. A failed load leaves no mark behind, so its
    next attempt starts from the table as it then is.
    """
    mark, run_id = fact_mark(warehouse, load_id, table)
    above = F.col("sale_id").isNotNull() & (F.col("sale_id") > F.lit(mark))
    candidates = batch.filter(above)
    repeated = (
        candidates.groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    )
    checked = flag_orphans(candidates, dims)
    counts = checked.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(F.col("_orphan").cast("int")).alias("orphan"),
        F.sum(overflowing(candidates).cast("int")).alias("overflow"),
    ).crossJoin(repeated.withColumnRenamed("n", "duplicate_id")).first()
    offered = batch.count()
    problems = {
        k: counts[k] or 0 for k in ("duplicate_id", "orphan", "overflow") if (counts[k] or 0) > 0
    }
    if problems:
        if run_id is not None:
            warehouse.record_commit(load_id, table, mark, run_id)
        return _rejected(warehouse, table, offered, problems)
    # a resumed run appends only the candidates its stopped attempt did not
    written = warehouse.read(table).select("sale_id").filter(F.col("sale_id") > F.lit(mark))
    rows = materialize(
        to_warehouse_types(candidates, table).join(written, "sale_id", "left_anti").select(
            *FACT_SALES.names
        )
    )
    loaded = rows.count()
    if load_id is not None and run_id is None:
        run_id = warehouse.record_intent(load_id, table, mark)
    warehouse.append(table, rows)
    if load_id is not None:
        warehouse.record_commit(load_id, table, _mark_after(mark, rows), run_id)
    return LoadResult(table, rows, offered, loaded, offered - loaded)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_offered", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_skipped", T.LongType()),
        T.StructField("dispositions", T.MapType(T.StringType(), T.LongType())),
        T.StructField("problems", T.MapType(T.StringType(), T.LongType())),
    ]
)


def load_audit(spark, results: list[LoadResult]) -> DataFrame:
    """One row per load: rows offered, loaded and skipped, the count per
    disposition and, for a failed strict load, the count per problem."""
    rows = [
        (r.table, r.status, r.offered, r.loaded, r.skipped, dict(r.dispositions), dict(r.problems))
        for r in results
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
