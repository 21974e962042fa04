"""Rule-based insights: territories, marketing ROI and product reach.

Each rule is a small aggregate over the facts. The report turns the rule
outputs into at most three rows of text with one-row aggregates, so nothing
but the final few rows ever leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio

UNKNOWN_REGION = "(no region)"
MONEY = "decimal(22,2)"
MARKETING = "decimal(20,2)"

# Fixed explanatory text per insight. These are stated assumptions about the
# kind of effect to expect, not estimates computed from the data.
EXPECTED_IMPACT = {
    "Territory Optimization": "Assumption, not an estimate: moving strong reps into "
    "lagging high-potential territories is expected to lift their revenue.",
    "Marketing ROI": "Assumption, not an estimate: shifting spend toward the "
    "best-returning region is expected to raise overall marketing ROI.",
    "Product Growth": "Assumption, not an estimate: wider prescriber reach is "
    "expected to grow revenue of these products.",
}


def territory_totals(fact: DataFrame) -> DataFrame:
    """Revenue and marketing per territory key: the one fact aggregate the
    territory and region rules share."""
    return (
        fact.filter(F.col("territory_key").isNotNull())
        .groupBy("territory_key")
        .agg(F.sum("revenue").alias("key_revenue"), F.sum("marketing_spend").alias("key_marketing"))
    )


def _with_attrs(totals: DataFrame, territory: DataFrame, attrs: list[str]) -> DataFrame:
    return totals.join(territory.select("territory_key", *attrs), "territory_key")


def underperforming_territories(
    fact: DataFrame,
    territory: DataFrame,
    tier: str = "High",
    factor: float = 0.7,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Territories of potential ``tier`` whose revenue is strictly below
    ``factor`` times the mean revenue of all territories of that tier.
    ``totals`` may pass a precomputed :func:`territory_totals`."""
    totals = territory_totals(fact) if totals is None else totals
    groups = (
        _with_attrs(totals, territory, ["territory_name", "region", "market_potential"])
        .groupBy("territory_name", "region", "market_potential")
        .agg(F.sum("key_revenue").cast(MONEY).alias("total_revenue"))
    )
    tier_window = W.partitionBy("market_potential")
    tier_mean = F.try_divide(
        F.sum("total_revenue").over(tier_window).cast("double"),
        F.count("total_revenue").over(tier_window).cast("double"),
    )
    scored = groups.withColumn("avg_revenue_by_potential", tier_mean)
    return scored.filter(
        (F.col("market_potential") == tier)
        & (F.col("total_revenue").cast("double") < F.lit(factor) * F.col("avg_revenue_by_potential"))
    ).select("territory_name", "region", "total_revenue", "avg_revenue_by_potential")


def region_marketing_roi(
    fact: DataFrame, territory: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Revenue, marketing and ROI per territory region, best ROI first
    (NULL ROI counts as best), ties by region. ``totals`` may pass a
    precomputed :func:`territory_totals`."""
    totals = territory_totals(fact) if totals is None else totals
    grouped = (
        _with_attrs(totals, territory, ["region"])
        .groupBy("region")
        .agg(
            F.sum("key_revenue").cast(MONEY).alias("total_revenue"),
            F.sum("key_marketing").cast(MARKETING).alias("total_marketing"),
        )
        .withColumn("roi", ratio("total_revenue", "total_marketing"))
    )
    return grouped.orderBy(F.col("roi").desc_nulls_first(), F.col("region").asc_nulls_last())


def _roi_order_key():
    # sorts like ORDER BY roi DESC NULLS FIRST, region ASC NULLS LAST
    return F.struct(
        F.col("roi").isNotNull().alias("a"),
        (-F.col("roi")).alias("b"),
        F.col("region").isNull().alias("c"),
        F.col("region").alias("d"),
    )


def best_worst_region(roi: DataFrame) -> DataFrame:
    """The first and last region of ``region_marketing_roi``'s order, found
    with one aggregate; no row when there are no regions."""
    summary = roi.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("region", _roi_order_key()).alias("best_region"),
        F.max_by("region", _roi_order_key()).alias("worst_region"),
    )
    return summary.filter(F.col("_n") > 0).select("best_region", "worst_region")


def low_penetration_products(
    fact: DataFrame, product: DataFrame, threshold: int = 50, k: int = 5
) -> DataFrame:
    """Top ``k`` revenue products among those with fewer than ``threshold``
    distinct prescribers, grouped by name and category."""
    sales = fact.filter(F.col("product_key").isNotNull()).select(
        "product_key", "doctor_key", "revenue"
    )
    grouped = (
        sales.join(product.select("product_key", "product_name", "category"), "product_key")
        .groupBy("product_name", "category")
        .agg(
            F.countDistinct("doctor_key").alias("prescriber_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return (
        grouped.filter(F.col("prescriber_count") < threshold)
        .orderBy(
            F.col("total_revenue").desc_nulls_first(),
            F.col("product_name").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
        )
        .limit(k)
        .select("product_name", "category", "prescriber_count", "total_revenue")
    )


def _ordered_names(rows: DataFrame, order: list, name_col: str, at_most: int) -> DataFrame:
    """One row: the number of ``rows``, and the names of the first ``at_most``
    in ``order``. Only those leave their tasks."""
    keyed = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], F.col(name_col).alias("name"))
    first = rows.select(keyed.alias("row")).orderBy("row").limit(at_most)
    names = first.agg(F.transform(F.sort_array(F.collect_list("row")), lambda x: x["name"]).alias("names"))
    return rows.agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(names))


def _best_first() -> list:
    """Sorts the few products of the report like :func:`low_penetration_products`."""
    return [
        F.col("total_revenue").isNotNull().alias("k0"),
        (-F.col("total_revenue")).alias("k1"),
        F.col("product_name").isNull().alias("k2"),
        F.col("product_name").alias("k3"),
        F.col("category").isNull().alias("k4"),
        F.col("category").alias("k5"),
    ]


def insights_report(
    underperforming: DataFrame,
    best_worst: DataFrame,
    low_products: DataFrame,
    shift_percent: int = 20,
    max_named: int = 3,
) -> DataFrame:
    """Up to three insight rows: territory optimization (only when there are
    underperforming territories), marketing ROI (when any region exists) and
    product growth (always)."""
    territory = _ordered_names(
        underperforming,
        [F.col("total_revenue").cast("double"), F.col("territory_name")],
        "territory_name",
        max_named,
    ).filter(F.col("n") > 0)
    territory_row = territory.select(
        F.lit("Territory Optimization").alias("category"),
        F.format_string(
            "%d high-potential territories earn less than 70%% of the mean revenue of their potential tier",
            F.col("n"),
        ).alias("finding"),
        F.format_string(
            "Assign top-performing reps to %s",
            F.array_join("names", ", "),
        ).alias("recommendation"),
        F.lit(EXPECTED_IMPACT["Territory Optimization"]).alias("expected_impact"),
    )
    best = F.coalesce(F.col("best_region"), F.lit(UNKNOWN_REGION))
    worst = F.coalesce(F.col("worst_region"), F.lit(UNKNOWN_REGION))
    roi_row = best_worst.select(
        F.lit("Marketing ROI").alias("category"),
        F.format_string(
            "%s has the highest marketing ROI and %s the lowest",
            best,
            worst,
        ).alias("finding"),
        F.format_string(
            "Move %d%% of the marketing spend of %s to %s",
            F.lit(shift_percent),
            worst,
            best,
        ).alias("recommendation"),
        F.lit(EXPECTED_IMPACT["Marketing ROI"]).alias("expected_impact"),
    )
    products = low_products.agg(
        F.count(F.lit(1)).alias("n"),
        F.transform(
            F.sort_array(F.collect_list(F.struct(*_best_first(), F.col("product_name").alias("name")))), lambda x: x["name"]
        ).alias("names"),
    )
    product_row = products.select(
        F.lit("Product Growth").alias("category"),
        F.format_string(
            "%d high-revenue products reach few prescribers", F.col("n")
        ).alias("finding"),
        F.concat(
            F.lit("Broaden prescriber outreach for: "), F.array_join(F.col("names"), ", ")
        ).alias("recommendation"),
        F.lit(EXPECTED_IMPACT["Product Growth"]).alias("expected_impact"),
    )
    return territory_row.unionByName(roi_row).unionByName(product_row)
