"""Data-quality, derivation and estimate jobs over a folder of star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import approx, derive, quality
from salesmart.schema import FOREIGN_KEYS
from salesmart.star import Star, read_all, read_table


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_violations(read_all(spark, folder))


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_all(spark, folder)
    facts = {name: tables[name] for name in quality.FACT_TABLES}
    dims = {name: tables[name] for name in FOREIGN_KEYS.values()}
    return quality.orphan_facts(facts, dims)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conform_to_schema(read_all(spark, folder))


def integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.integrity_summary(read_all(spark, folder))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return quality.high_water_mark(read_table(spark, folder, "fact_sales"))


def net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return derive.net_revenue(star.fact_sales, star.dim_product)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return derive.revenue_reconciliation(star.fact_sales, star.dim_product)


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the calendar over the span of the stored one; on a clean
    calendar the result equals dim_date row for row."""
    dates = read_table(spark, folder, "dim_date")
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    return derive.calendar_dimension(spark, first, last)


def rep_doctor_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return approx.rep_doctor_coverage(star.fact_sales, star.dim_sales_rep)


def rep_revenue_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return approx.rep_revenue_quartiles(star.fact_sales, star.dim_sales_rep)


def product_prescribers_approx(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return approx.product_prescribers(star.fact_sales, star.dim_product)
