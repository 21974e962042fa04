"""Integrity checks that the warehouse cannot enforce on Parquet files.

Spark tables accept NULL and repeated keys, dangling references and values
that do not fit the warehouse types; these checks find them. Each check
scans a table once (column pruning keeps the scan to the columns it needs)
and counts with aggregates that combine map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.ordering import materialize
from salesmart.schema import FOREIGN_KEYS, NUMERIC_TYPE, PRIMARY_KEY, REQUIRED, STRING_WIDTH

FACT_TABLES = ("fact_sales", "fact_sales_batch")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and NULL or repeated key value, with its row count."""
    frames = []
    for name, df in tables.items():
        key = PRIMARY_KEY[name]
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col("key_value").cast("bigint").alias("key_value"),
                "row_count",
            )
        )
    return _union(frames)


def orphan_facts(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no row in its dimension, one
    row per fact row and offending column.

    Each fact table is read once and joined with the keys of all dimensions;
    Spark broadcasts those of a checked size and shuffles the ones that grow,
    splitting skewed keys at run time.
    """
    frames = []
    for source, fact in facts.items():
        flagged, checks = _orphan_flags(fact.select("sale_id", *FOREIGN_KEYS), dims)
        orphans = [
            F.when(orphan, F.struct(F.lit(column).alias("key_column"), F.col(column).cast("bigint").alias("key_value")))
            for column, _, orphan in checks
        ]
        frames.append(
            flagged.select(
                F.lit(source).alias("source_table"),
                F.col("sale_id").cast("bigint").alias("sale_id"),
                F.inline(F.array_compact(F.array(*orphans))),
            )
        )
    return _union(frames)


def overflows(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """True where ``value`` is not finite or, rounded half away from zero to
    the target scale, does not fit ``target``. Values whose source type fits
    the target by construction give false without work."""
    if isinstance(source, (T.DoubleType, T.FloatType)):
        bad = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        finite = F.when(bad, F.lit(None)).otherwise(value)
    else:
        bad = F.lit(False)
        finite = value
    if isinstance(target, T.IntegerType):
        if isinstance(source, (T.IntegerType, T.ShortType, T.ByteType)):
            return F.lit(False)
        rounded = F.round(finite.cast("double") if not isinstance(source, T.LongType) else finite, 0)
        out = (rounded > F.lit(2**31 - 1)) | (rounded < F.lit(-(2**31)))
    else:
        if isinstance(source, T.DecimalType) and (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        ):
            return F.lit(False)
        limit = 10 ** (target.precision - target.scale)
        out = F.abs(F.round(finite, target.scale)) >= F.lit(limit)
    return F.coalesce(bad | out, bad, F.lit(False))


def _problems(name: str, df: DataFrame, as_table: str) -> list[tuple[str, str, Column]]:
    """(column, problem, condition) triples that apply to one table."""
    out = []
    schema = {f.name: f.dataType for f in df.schema.fields}
    key = PRIMARY_KEY[as_table]
    for column in (key, *REQUIRED.get(as_table, ())):
        if column in schema:
            out.append((column, "null_required", F.col(column).isNull()))
    for column, dtype in schema.items():
        if column in STRING_WIDTH and isinstance(dtype, T.StringType):
            out.append((column, "too_long", F.length(column) > STRING_WIDTH[column]))
        if column in NUMERIC_TYPE:
            out.append((column, "overflow", overflows(F.col(column), dtype, NUMERIC_TYPE[column])))
    return out


def _table_as(name: str) -> str:
    """Batches follow the rules of the table they load into."""
    return {"fact_sales_batch": "fact_sales", "dim_doctor_batch": "dim_doctor"}.get(name, name)


def _orphan_flags(df: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """Left-join each dimension's keys to a fact table; returns the flagged
    rows and (column, 'orphan', condition) checks on them."""
    checks = []
    for column, dim_name in FOREIGN_KEYS.items():
        if column not in df.columns:
            continue
        keys = (
            dims[dim_name]
            .select(F.col(PRIMARY_KEY[dim_name]).alias(column))
            .filter(F.col(column).isNotNull())
            .distinct()
            .withColumn(f"_has_{column}", F.lit(True))
        )
        df = df.join(keys, column, "left")
        checks.append((column, "orphan", F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()))
    return df, checks


def problem_counts(name: str, df: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """(column_name, problem, violation_count, total_rows) for one table, in
    one scan, including zero counts. With ``dims``, orphan foreign keys of a
    fact table are counted in the same pass."""
    checks = _problems(name, df, _table_as(name))
    if dims is not None and name in FACT_TABLES:
        df, orphan_checks = _orphan_flags(df, dims)
        checks = checks + orphan_checks
    sums = [
        F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"c{i}")
        for i, (_, _, cond) in enumerate(checks)
    ]
    row = df.agg(F.count(F.lit(1)).alias("total_rows"), *sums)
    if not checks:
        return row.select(
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("problem"),
            F.lit(0).cast("bigint").alias("violation_count"),
            "total_rows",
        ).filter(F.lit(False))
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(problem).alias("problem"),
                    F.col(f"c{i}").alias("violation_count"),
                )
                for i, (column, problem, _) in enumerate(checks)
            ]
        )
    )
    return row.select(stacked.alias("p"), "total_rows").select("p.*", "total_rows")


def conform_to_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, column and problem ('null_required', 'too_long',
    'overflow'), the number of offending rows, where above zero."""
    frames = [
        problem_counts(name, df)
        .filter(F.col("violation_count") > 0)
        .select(F.lit(name).alias("table_name"), "column_name", "problem", "violation_count")
        for name, df in tables.items()
    ]
    return _union(frames)


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, reference and type violations per table, check and column, with
    the table's row count. Each table is read twice: once for all per-row
    checks (orphan keys of the fact tables included) and once for repeated
    keys."""
    frames = []
    dims = {n: tables[n] for n in FOREIGN_KEYS.values()}
    checks = {"null_required": "null_key", "too_long": "too_long", "overflow": "overflow",
              "orphan": "orphan"}
    for name, df in tables.items():
        key = PRIMARY_KEY[name]
        # a few rows per table, read by the two branches below
        counts = materialize(problem_counts(name, df, dims))
        per_row = counts.filter(
            (F.col("problem") != "null_required") | (F.col("column_name") == key)
        ).select(
            F.element_at(F.create_map(*[F.lit(x) for kv in checks.items() for x in kv]), F.col("problem"))
            .alias("check_name"),
            "column_name",
            F.col("violation_count").alias("violating_rows"),
            "total_rows",
        )
        dup = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows"))
            .crossJoin(F.broadcast(counts.select("total_rows").limit(1)))
            .select(
                F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("column_name"),
                "violating_rows", "total_rows",
            )
        )
        frames.append(
            per_row.unionByName(dup)
            .filter(F.col("violating_rows") > 0)
            .select(F.lit(name).alias("table_name"), "check_name", "column_name",
                    "violating_rows", "total_rows")
        )
    return _union(frames)


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: the largest non-NULL sale_id, or 0 for an empty table."""
    return fact.agg(F.coalesce(F.max("sale_id"), F.lit(0)).cast("bigint").alias("mark"))
