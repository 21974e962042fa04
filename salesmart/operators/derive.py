"""Derived tables: the calendar dimension and list-price revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVENUE = "decimal(12,2)"


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    date_key counts days from 1; day_of_week is 0 for Monday to 6 for
    Sunday; month_name is the full English name; weekends are days 5 and 6.
    """
    days = (end - start).days + 1
    base = spark.range(0, max(days, 0)).select(
        (F.col("id") + 1).alias("date_key"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
    )
    weekday = F.weekday("date")
    return base.select(
        "date_key",
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        weekday.alias("day_of_week"),
        F.date_format("date", "MMMM").alias("month_name"),
        (weekday >= 5).alias("is_weekend"),
    )


def list_price_revenue(quantity, unit_price, discount_percent):
    """quantity x unit price x (1 - discount / 100), exact, rounded half to
    even to cents; NULL when an input is NULL or the result does not fit."""
    exact = quantity.cast("decimal(10,0)") * unit_price * (F.lit(1) - discount_percent / F.lit(100))
    return F.bround(exact, 2).try_cast(REVENUE)


def net_revenue(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Each sale's revenue at the product's list price; the price itself is
    not returned. Sales without a product row drop out."""
    priced = fact.select(
        "sale_id", "product_key", "quantity_sold", "discount_percent"
    ).join(product.select("product_key", "unit_price"), "product_key")
    return priced.select(
        "sale_id",
        "product_key",
        "quantity_sold",
        "discount_percent",
        list_price_revenue(
            F.col("quantity_sold"), F.col("unit_price"), F.col("discount_percent")
        ).alias("revenue"),
    )


def revenue_reconciliation(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales whose recorded revenue differs from the list-price revenue.

    Both amounts come from the same row after the product price is joined,
    so the facts are read once and never joined to themselves.
    """
    priced = fact.select(
        "sale_id", "product_key", "quantity_sold", "discount_percent", "revenue"
    ).join(product.select("product_key", "unit_price"), "product_key")
    compared = priced.select(
        "sale_id",
        "product_key",
        "revenue",
        list_price_revenue(
            F.col("quantity_sold"), F.col("unit_price"), F.col("discount_percent")
        ).alias("list_revenue"),
    ).filter(F.col("revenue").isNotNull() & F.col("list_revenue").isNotNull())
    return compared.withColumn(
        "difference", (F.col("revenue") - F.col("list_revenue")).cast("decimal(13,2)")
    ).filter(F.col("difference") != 0)
