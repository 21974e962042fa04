"""Datasets that feed the three dashboards.

Each chart of the dashboards is a table here; rendering is left to the
consumer. Top-k selections compile to a per-partition top-k followed by a
merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import per_thousand, ratio
from salesmart.operators.views import quarterly_region_totals

MONEY = "decimal(22,2)"
MARKETING = "decimal(20,2)"


def _top_revenue_order():
    return [F.col("total_revenue").desc_nulls_first(), F.col("rep_key").asc()]


def top_reps(rep_performance: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-revenue reps, NULL revenue first, ties by rep_key."""
    return (
        rep_performance.select(
            "rep_key",
            "rep_name",
            "region",
            "total_revenue",
            "marketing_roi",
            "unique_doctors_covered",
            "performance_category",
        )
        .orderBy(*_top_revenue_order())
        .limit(n)
    )


def top_rep_coverage(top: DataFrame, n: int = 10) -> DataFrame:
    """Revenue and doctor coverage of the first ``n`` rows of ``top_reps``."""
    return (
        top.orderBy(*_top_revenue_order())
        .limit(n)
        .select("rep_key", "rep_name", "total_revenue", "unique_doctors_covered")
    )


def performance_mix(top: DataFrame) -> DataFrame:
    """Reps per performance band among the rows of ``top_reps``."""
    return top.groupBy("performance_category").agg(
        F.count(F.lit(1)).alias("rep_count")
    )


def territory_revenue(fact: DataFrame, territory: DataFrame) -> DataFrame:
    """Revenue and revenue per 1,000 residents per distinct territory.

    Facts are summed per territory key first, so only one row per key meets
    the territory attributes; look-alike territories then merge by attributes.
    There is no date join: facts with unknown dates still count.
    """
    per_key = (
        fact.filter(F.col("territory_key").isNotNull())
        .groupBy("territory_key")
        .agg(F.sum("revenue").alias("key_revenue"))
    )
    attrs = ["territory_name", "region", "market_potential", "population"]
    grouped = (
        per_key.join(territory.select("territory_key", *attrs), "territory_key")
        .groupBy(*attrs)
        .agg(F.sum("key_revenue").cast(MONEY).alias("total_revenue"))
    )
    return grouped.select(
        "territory_name",
        "region",
        "total_revenue",
        "market_potential",
        per_thousand("total_revenue", "population").alias("revenue_per_1k_population"),
    )


def territory_region_matrix(territory_rows: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Territories as rows, regions as columns, revenue in the cells, 0 where
    a territory has no revenue in a region.

    ``regions`` fixes the columns; by default they are the distinct non-NULL
    regions, sorted, read from ``territory_rows`` (a bounded list: one entry
    per region value of the territory dimension).
    """
    rows = territory_rows.filter(
        F.col("territory_name").isNotNull() & F.col("region").isNotNull()
    )
    if regions is None:
        regions = sorted(r[0] for r in rows.select("region").distinct().collect())
    cell = F.coalesce(F.col("total_revenue"), F.lit(0).cast(MONEY))
    sums = [
        F.coalesce(F.sum(F.when(F.col("region") == r, cell)), F.lit(0)).cast(MONEY).alias(f"_{i}")
        for i, r in enumerate(regions)
    ]
    if not sums:
        return rows.select("territory_name").distinct()
    # Region names come last: two of them may differ only in case.
    return rows.groupBy("territory_name").agg(*sums).toDF("territory_name", *regions)


def quarterly_region_roi(fact: DataFrame, date: DataFrame, territory: DataFrame) -> DataFrame:
    """Revenue, marketing and ROI per region and quarter, in time order."""
    totals = quarterly_region_totals(fact, date, territory)
    return totals.orderBy(
        F.col("year").asc_nulls_last(),
        F.col("quarter").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    ).select(
        F.concat(F.col("year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string")).alias(
            "period"
        ),
        "region",
        "quarterly_revenue",
        "quarterly_marketing",
        ratio("quarterly_revenue", "quarterly_marketing").alias("roi"),
    )


def region_series(quarterly: DataFrame) -> DataFrame:
    """One time-ordered (period, revenue) series per non-NULL region.

    A series holds one entry per quarter with sales, so its length is bounded
    by the calendar, not by the number of facts. Entries sort by period, then
    by revenue, so quarters with a missing year or quarter (NULL period) come
    first in a fixed order.
    """
    point = F.struct(
        F.col("period").alias("period"), F.col("quarterly_revenue").alias("quarterly_revenue")
    )
    return (
        quarterly.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
    )
