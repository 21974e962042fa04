"""Sketch-based estimates for fast reporting at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so a 5% error bound sits five standard
deviations out. Quantiles use Spark's Greenwald-Khanna summary with a rank
error of 1 / accuracy. Both merge partial sketches map-side, so no group is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.views import rep_totals

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def rep_doctor_coverage(fact: DataFrame, rep: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct doctors per rep with at least one joined fact."""
    per_rep = (
        fact.filter(F.col("rep_key").isNotNull())
        .groupBy("rep_key")
        .agg(F.approx_count_distinct("doctor_key", rsd).cast("double").alias("estimated_doctors"))
    )
    return per_rep.join(rep.select("rep_key"), "rep_key", "left_semi")


def rep_revenue_quartiles(
    fact: DataFrame, rep: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated 25th and 75th percentiles of rep total revenue."""
    totals = rep_totals(fact).join(rep.select("rep_key"), "rep_key", "left_semi")
    q = F.percentile_approx(
        F.col("total_revenue").cast("double"), [0.25, 0.75], accuracy
    )
    return totals.agg(q.alias("_q")).select(
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p75")
    )


def product_prescribers(fact: DataFrame, product: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct prescribers and exact revenue per (name, category)."""
    sales = fact.filter(F.col("product_key").isNotNull()).select(
        "product_key", "doctor_key", "revenue"
    )
    return (
        sales.join(product.select("product_key", "product_name", "category"), "product_key")
        .groupBy("product_name", "category")
        .agg(
            F.approx_count_distinct("doctor_key", rsd).cast("double").alias("estimated_prescribers"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
