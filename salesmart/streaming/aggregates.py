"""Streaming versions of the rep, quarterly, doctor and quality reports.

Facts stream in; the dimensions are static and joined to each micro-batch.
The state is kept at a grain fine enough that every reported number is a
plain sum over it: distinct reps per quarter and region come from state
kept per (quarter, region, rep), and repeated sale ids from state kept per
id, so no group ever needs a set of values in one place. Arrival order and
micro-batch sizes do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.operators.quality import overflows
from salesmart.schema import FOREIGN_KEYS, NUMERIC_TYPE, PRIMARY_KEY
from salesmart.streaming.changelog import current, run_updates

MONEY = "decimal(22,2)"
MARKETING = "decimal(20,2)"


COMPACT_EVERY = 50


def rep_totals(
    spark: SparkSession,
    facts: DataFrame,
    rep: DataFrame,
    out: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Per-rep transactions, revenue, units, marketing and ROI."""
    stream = facts.join(rep.select("rep_key"), "rep_key").groupBy("rep_key").agg(
        F.count("sale_id").alias("total_transactions"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity_sold").cast("bigint").alias("total_units_sold"),
        F.sum("marketing_spend").alias("total_marketing_spend"),
    )
    values = ["total_transactions", "total_revenue", "total_units_sold", "total_marketing_spend"]
    run_updates(stream, out, checkpoint, keys=["rep_key"], compact_every=compact_every)
    state = current(spark, out, ["rep_key"], values)
    return state.select(
        "rep_key",
        "total_transactions",
        F.col("total_revenue").cast(MONEY).alias("total_revenue"),
        "total_units_sold",
        F.col("total_marketing_spend").cast(MARKETING).alias("total_marketing_spend"),
        ratio("total_revenue", "total_marketing_spend").alias("marketing_roi"),
    )


def quarterly_region_revenue(
    spark: SparkSession,
    facts: DataFrame,
    date: DataFrame,
    territory: DataFrame,
    out: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Revenue, units, exact active reps and marketing per (year, quarter,
    region); the state is kept per rep within each quarter and region."""
    keys = ["year", "quarter", "region", "rep_key"]
    stream = (
        facts.join(date.select("date_key", "year", "quarter"), "date_key")
        .join(territory.select("territory_key", "region"), "territory_key")
        .groupBy(*keys)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity_sold").cast("bigint").alias("units"),
            F.sum("marketing_spend").alias("marketing"),
        )
    )
    run_updates(stream, out, checkpoint, keys=keys, compact_every=compact_every)
    per_rep = current(spark, out, keys, ["revenue", "units", "marketing"])
    return per_rep.groupBy("year", "quarter", "region").agg(
        F.sum("revenue").cast(MONEY).alias("quarterly_revenue"),
        F.sum("units").cast("bigint").alias("quarterly_units"),
        F.count("rep_key").alias("active_reps"),
        F.sum("marketing").cast(MARKETING).alias("quarterly_marketing"),
    )


def doctor_last_activity(
    spark: SparkSession,
    facts: DataFrame,
    date: DataFrame,
    out: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Prescription count and latest prescription date per doctor key."""
    stream = (
        facts.filter(F.col("doctor_key").isNotNull())
        .join(date.select("date_key", "date"), "date_key", "left")
        .groupBy("doctor_key")
        .agg(
            F.count("sale_id").alias("prescription_count"),
            F.max("date").alias("last_prescription_date"),
        )
    )
    run_updates(stream, out, checkpoint, keys=["doctor_key"], compact_every=compact_every)
    return current(spark, out, ["doctor_key"], ["prescription_count", "last_prescription_date"])


def batch_quality(
    spark: SparkSession,
    facts: DataFrame,
    dims: dict[str, DataFrame],
    out: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Key, reference and type violations of a streamed fact extract.

    State is kept per sale_id (NULL ids form one group) with row counts and
    per-check sums, so an id repeated across micro-batches is still seen as
    repeated.
    """
    flagged = facts
    checks = []
    for column, dim_name in FOREIGN_KEYS.items():
        keys = (
            dims[dim_name]
            .select(F.col(PRIMARY_KEY[dim_name]).alias(column))
            .filter(F.col(column).isNotNull())
            .distinct()
            .withColumn(f"_has_{column}", F.lit(True))
        )
        flagged = flagged.join(keys, column, "left")
        cond = F.col(column).isNotNull() & F.col(f"_has_{column}").isNull()
        checks.append(("orphan", column, cond))
    for f in facts.schema.fields:
        if f.name in NUMERIC_TYPE:
            checks.append(("overflow", f.name, overflows(F.col(f.name), f.dataType, NUMERIC_TYPE[f.name])))
    sums = [
        F.sum(cond.cast("int")).cast("bigint").alias(f"{check}__{column}")
        for check, column, cond in checks
    ]
    stream = flagged.groupBy("sale_id").agg(F.count(F.lit(1)).alias("rows"), *sums)
    values = ["rows"] + [f"{check}__{column}" for check, column, _ in checks]
    run_updates(stream, out, checkpoint, keys=["sale_id"], compact_every=compact_every)
    per_id = current(spark, out, ["sale_id"], values)
    is_null = F.col("sale_id").isNull()
    totals = per_id.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_key__sale_id"),
        F.sum(F.when(~is_null & (F.col("rows") > 1), F.col("rows"))).alias("duplicate_key__sale_id"),
        *[F.sum(F.col(v)).alias(v) for v in values[1:]],
    )
    names = ["null_key__sale_id", "duplicate_key__sale_id"] + values[1:]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n.split("__")[0]).alias("check_name"),
                    F.lit(n.split("__")[1]).alias("column_name"),
                    F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violating_rows"),
                )
                for n in names
            ]
        )
    )
    return (
        totals.select(stacked.alias("c"), F.col("total_rows").cast("bigint").alias("total_rows"))
        .select("c.*", "total_rows")
        .filter(F.col("violating_rows") > 0)
    )
