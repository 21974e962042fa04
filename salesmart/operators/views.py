"""The five analytic views of the star.

Each view is a function from DataFrames to a lazy DataFrame. Facts are
aggregated to the grain of the view before they meet a dimension that grows
with the data (reps, doctors), so the only fact-sized shuffle is the
aggregation itself, which combines map-side. Fixed-size dimensions (dates,
territories, products) are joined to the facts directly and broadcast by
Spark when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.measures import growth_percent, mean, per_thousand, ratio
from salesmart.functions.ordering import (
    materialize,
    percentiles_from_rank_table,
    rank_table,
    with_rank,
)

TOP_BAND = "Top Performer"
MIDDLE_BAND = "Average Performer"
LOW_BAND = "Underperformer"


def _transactions(fact: DataFrame, unique_ids: bool):
    """Count of distinct sale ids. Warehouse ids are unique and non-NULL, so a
    plain count gives the same number without a distinct aggregation."""
    return F.count("sale_id") if unique_ids else F.countDistinct("sale_id")


def rep_totals(fact: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Per-rep sums, keyed by rep_key, before the rep attributes are joined."""
    return (
        fact.filter(F.col("rep_key").isNotNull())
        .groupBy("rep_key")
        .agg(
            _transactions(fact, unique_ids).alias("total_transactions"),
            F.countDistinct("doctor_key").alias("unique_doctors_covered"),
            F.sum("revenue").alias("total_revenue"),
            mean("revenue").alias("avg_transaction_value"),
            F.sum("quantity_sold").cast("bigint").alias("total_units_sold"),
            F.sum("marketing_spend").alias("total_marketing_spend"),
        )
    )


def rep_performance(
    fact: DataFrame,
    rep: DataFrame,
    top_fraction: float = 0.75,
    low_fraction: float = 0.25,
    unique_ids: bool = True,
) -> DataFrame:
    """Per-rep totals, revenue and ROI ranks and a quartile band.

    Ranks are over all reps, descending with NULL first, ties sharing a rank.
    The band compares total revenue with the interpolated 75th and 25th
    percentiles of rep revenue.
    """
    reps = rep.select(
        "rep_key", "rep_name", "region", "team", "performance_tier", "experience_years"
    )
    joined = reps.join(rep_totals(fact, unique_ids), "rep_key", "inner").withColumn(
        "marketing_roi", ratio("total_revenue", "total_marketing_spend")
    )
    # the aggregate feeds two ranks, the percentiles and the output
    base = materialize(joined)
    # one ordering of the distinct revenues gives both the revenue rank and
    # the percentiles
    by_revenue = materialize(rank_table(base, "total_revenue"))
    cut = percentiles_from_rank_table(
        by_revenue, "total_revenue", {"p_top": top_fraction, "p_low": low_fraction}
    )
    revenue = F.col("total_revenue").cast("double")
    ranked = with_rank(base, "total_revenue", "revenue_rank", table=by_revenue)
    ranked = with_rank(ranked, "marketing_roi", "roi_rank")
    return ranked.crossJoin(F.broadcast(cut)).select(
        "rep_key",
        "rep_name",
        "region",
        "team",
        "performance_tier",
        "experience_years",
        "total_transactions",
        "unique_doctors_covered",
        "total_revenue",
        "avg_transaction_value",
        "total_units_sold",
        "total_marketing_spend",
        "marketing_roi",
        "revenue_rank",
        "roi_rank",
        F.when(revenue >= F.col("p_top"), F.lit(TOP_BAND))
        .when(revenue >= F.col("p_low"), F.lit(MIDDLE_BAND))
        .otherwise(F.lit(LOW_BAND))
        .alias("performance_category"),
    )


def territory_analysis(
    fact: DataFrame, territory: DataFrame, date: DataFrame
) -> DataFrame:
    """Per-territory sales, coverage, active quarters, revenue per 1,000
    residents, and fit to market potential against the mean territory."""
    sales = fact.filter(
        F.col("territory_key").isNotNull() & F.col("date_key").isNotNull()
    ).select("territory_key", "date_key", "doctor_key", "revenue", "quantity_sold")
    dated = sales.join(date.select("date_key", "year", "quarter"), "date_key")
    # Few rows per doctor and quarter are left for the two distinct counts, which triple what they read.
    visits = dated.groupBy("territory_key", "doctor_key", "year", "quarter").agg(
        F.sum("revenue").alias("revenue"), F.count("revenue").alias("sales"), F.sum("quantity_sold").alias("units")
    )
    money = visits.schema["revenue"].dataType
    per_territory = visits.groupBy("territory_key").agg(
        F.countDistinct("doctor_key").alias("doctors_covered"),
        F.sum("revenue").cast(money).alias("total_revenue"),
        F.sum("units").cast("bigint").alias("total_units"),
        ratio(F.sum("revenue"), F.sum("sales")).alias("avg_sale_value"),
        F.countDistinct("year", "quarter").alias("quarters_active"),
    )
    rows = territory.select(
        "territory_key", "territory_name", "region", "state", "population", "market_potential"
    ).join(per_territory, "territory_key", "inner")
    rows = materialize(rows)
    overall = rows.agg(mean("total_revenue").alias("_mean_revenue"))
    revenue = F.col("total_revenue").cast("double")
    return rows.crossJoin(F.broadcast(overall)).select(
        "territory_key",
        "territory_name",
        "region",
        "state",
        "population",
        "market_potential",
        "doctors_covered",
        "total_revenue",
        "total_units",
        "avg_sale_value",
        "quarters_active",
        per_thousand("total_revenue", "population").alias("revenue_per_1k_population"),
        F.when(
            (F.col("market_potential") == "High") & (revenue < F.col("_mean_revenue")),
            F.lit("Underutilized"),
        )
        .when(
            (F.col("market_potential") == "Low") & (revenue > F.col("_mean_revenue")),
            F.lit("Overperforming"),
        )
        .otherwise(F.lit("Expected"))
        .alias("market_alignment"),
    )


def doctor_insights(
    doctor: DataFrame,
    fact: DataFrame,
    date: DataFrame,
    as_of: dt.date | None = None,
    unique_ids: bool = True,
) -> DataFrame:
    """Activity and recency for every doctor, including doctors with no sales.

    The facts are aggregated per doctor first and the doctors are the
    preserved side of the outer join, so no fact-sized table is ever the
    preserved side of a join.
    """
    as_of = as_of or dt.date.today()
    sales = fact.filter(F.col("doctor_key").isNotNull()).select(
        "doctor_key", "sale_id", "product_key", "rep_key", "revenue", "quantity_sold", "date_key"
    )
    dated = sales.join(date.select("date_key", "date"), "date_key", "left")
    per_doctor = dated.groupBy("doctor_key").agg(
        _transactions(sales, unique_ids).alias("prescription_count"),
        F.countDistinct("product_key").alias("unique_products_prescribed"),
        F.sum("revenue").alias("total_prescription_value"),
        mean("quantity_sold").alias("avg_quantity_per_prescription"),
        F.countDistinct("rep_key").alias("reps_interacted_with"),
        F.max("date").alias("last_prescription_date"),
    )
    rows = doctor.select(
        "doctor_key", "doctor_name", "specialty", "prescription_volume"
    ).join(per_doctor, "doctor_key", "left")
    return rows.select(
        "doctor_key",
        "doctor_name",
        "specialty",
        "prescription_volume",
        F.coalesce("prescription_count", F.lit(0)).cast("bigint").alias("prescription_count"),
        F.coalesce("unique_products_prescribed", F.lit(0))
        .cast("bigint")
        .alias("unique_products_prescribed"),
        "total_prescription_value",
        "avg_quantity_per_prescription",
        F.coalesce("reps_interacted_with", F.lit(0)).cast("bigint").alias("reps_interacted_with"),
        "last_prescription_date",
        F.datediff(F.lit(as_of), F.col("last_prescription_date")).alias(
            "days_since_last_prescription"
        ),
    )


def product_performance(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per-product totals with share of and rank within the category.

    Products are grouped by their attributes, so look-alike products under
    different keys merge. The windows run over the product-level aggregate,
    whose size is bounded by the product dimension, not by the facts.
    """
    attrs = ["category", "product_name", "unit_price", "patent_status"]
    sales = fact.filter(F.col("product_key").isNotNull()).select(
        "product_key", "revenue", "quantity_sold", "discount_percent", "doctor_key"
    )
    joined = sales.join(product.select("product_key", *attrs), "product_key")
    grouped = joined.groupBy(*attrs).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity_sold").cast("bigint").alias("total_units_sold"),
        mean("discount_percent").alias("avg_discount"),
        F.countDistinct("doctor_key").alias("unique_prescribers"),
    )
    in_category = W.partitionBy("category")
    return grouped.select(
        *attrs,
        "total_revenue",
        "total_units_sold",
        "avg_discount",
        "unique_prescribers",
        ratio("total_revenue", F.sum("total_revenue").over(in_category)).alias(
            "category_revenue_share"
        ),
        F.rank()
        .over(in_category.orderBy(F.col("total_revenue").desc_nulls_first()))
        .cast("bigint")
        .alias("rank_in_category"),
    )


def quarterly_sales(fact: DataFrame, date: DataFrame, territory: DataFrame) -> DataFrame:
    """Facts with their calendar quarter and the territory's region."""
    sales = fact.filter(
        F.col("date_key").isNotNull() & F.col("territory_key").isNotNull()
    ).select("date_key", "territory_key", "rep_key", "revenue", "quantity_sold", "marketing_spend")
    return sales.join(date.select("date_key", "year", "quarter"), "date_key").join(
        territory.select("territory_key", "region"), "territory_key"
    )


def quarterly_region_totals(fact: DataFrame, date: DataFrame, territory: DataFrame) -> DataFrame:
    """Revenue, units, active reps and marketing per (year, quarter, region)."""
    return (
        quarterly_sales(fact, date, territory)
        .groupBy("year", "quarter", "region")
        .agg(
            F.sum("revenue").alias("quarterly_revenue"),
            F.sum("quantity_sold").cast("bigint").alias("quarterly_units"),
            F.countDistinct("rep_key").alias("active_reps"),
            F.sum("marketing_spend").alias("quarterly_marketing"),
        )
    )


def quarterly_trends(fact: DataFrame, date: DataFrame, territory: DataFrame) -> DataFrame:
    """Regional quarters with growth over the previous quarter that had sales
    and marketing efficiency. The lag window runs per region over at most one
    row per quarter."""
    totals = quarterly_region_totals(fact, date, territory)
    previous = F.lag("quarterly_revenue").over(
        W.partitionBy("region").orderBy(
            F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last()
        )
    )
    return totals.withColumn("prev_quarter_revenue", previous).select(
        "year",
        "quarter",
        "region",
        "quarterly_revenue",
        "quarterly_units",
        "active_reps",
        "quarterly_marketing",
        "prev_quarter_revenue",
        growth_percent("quarterly_revenue", "prev_quarter_revenue").alias("qoq_growth_rate"),
        ratio("quarterly_revenue", "quarterly_marketing").alias("marketing_efficiency"),
    )
