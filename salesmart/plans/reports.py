"""Report jobs over a folder of star tables.

Each function takes a session and the folder holding ``<table>.parquet`` for
every star table, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import views
from salesmart.star import Star


def calendar_end_next_day(star: Star) -> dt.date:
    """The day after the last calendar date: the as-of date of a snapshot."""
    last = star.dim_date.agg(F.max("date")).first()[0]
    return last + dt.timedelta(days=1)


def rep_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return views.rep_performance(star.fact_sales, star.dim_sales_rep)


def territory_analysis(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return views.territory_analysis(star.fact_sales, star.dim_territory, star.dim_date)


def doctor_insights(
    spark: SparkSession, folder: str, as_of: dt.date | None = None
) -> DataFrame:
    """Doctor activity; recency is measured to ``as_of``, by default the day
    after the snapshot's last calendar date so reruns give the same report."""
    star = Star.read(spark, folder)
    as_of = as_of or calendar_end_next_day(star)
    return views.doctor_insights(star.dim_doctor, star.fact_sales, star.dim_date, as_of)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return views.product_performance(star.fact_sales, star.dim_product)


def quarterly_trends(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return views.quarterly_trends(star.fact_sales, star.dim_date, star.dim_territory)
