"""The star in SQL: views that stay current, and catalog tables loaded once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import reports
from salesmart.schema import STAR_TABLES
from salesmart.sources import catalog
from salesmart.star import read_table

REPORTS = ("rep_performance", "territory_analysis", "doctor_insights", "product_performance", "quarterly_trends")


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture()
def star(spark, odd, tmp_path):
    for name in STAR_TABLES:
        read_table(spark, odd, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_ranks_and_bands_of_reps_without_revenue(spark, star):
    facts = read_table(spark, star, "fact_sales").withColumn("revenue", F.when(F.col("rep_key") % 4 > 0, F.col("revenue")))
    facts = facts.withColumn("revenue", F.when(F.col("rep_key") % 5 == 0, F.lit(7)).otherwise(F.col("revenue")).cast("decimal(12,2)"))
    few = facts.filter((F.col("rep_key") % 5 > 0) | (F.col("sale_id") % 50 == 0))
    few.write.parquet(f"{star}/few.parquet")
    spark.read.parquet(f"{star}/few.parquet").write.mode("overwrite").parquet(f"{star}/fact_sales.parquet")
    view = catalog.run_sql(spark, star, "SELECT * FROM vw_rep_performance")
    assert rows(view) == rows(reports.rep_performance(spark, star))
