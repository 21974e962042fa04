"""Properties that hold on any star: shares, totals and batched loading."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salesmart.operators import load, views
from salesmart.schema import FOREIGN_KEYS, STAR_TABLES
from salesmart.session import shuffle_partitions_for
from salesmart.sources.warehouse import Warehouse, copy_tables
from salesmart.star import Star, read_table


def test_category_shares_sum_to_one(spark, sf001):
    star = Star.read(spark, sf001)
    perf = views.product_performance(star.fact_sales, star.dim_product)
    sums = perf.groupBy("category").agg(F.sum("category_revenue_share").alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)


def test_view_totals_equal_fact_total_without_null_keys(spark, sf001):
    star = Star.read(spark, sf001)
    complete = star.fact_sales.dropna(subset=list(FOREIGN_KEYS))
    joinable = (
        complete.join(star.dim_date.select("date_key"), "date_key", "left_semi")
        .join(star.dim_sales_rep.select("rep_key"), "rep_key", "left_semi")
        .join(star.dim_territory.select("territory_key"), "territory_key", "left_semi")
    )
    total = joinable.agg(F.sum("revenue")).first()[0]
    reps = views.rep_performance(joinable, star.dim_sales_rep).agg(F.sum("total_revenue")).first()[0]
    territories = views.territory_analysis(joinable, star.dim_territory, star.dim_date).agg(
        F.sum("total_revenue")
    ).first()[0]
    quarters = views.quarterly_trends(joinable, star.dim_date, star.dim_territory).agg(
        F.sum("quarterly_revenue")
    ).first()[0]
    assert total == reps == territories == quarters


def test_loading_id_ordered_halves_equals_loading_once(spark, odd, tmp_path):
    batch = read_table(spark, odd, "fact_sales_batch")
    ids = sorted(r.sale_id for r in batch.filter(F.col("sale_id").isNotNull()).select("sale_id").distinct().collect())
    middle = ids[len(ids) // 2]
    results = []
    for label, parts in (
        ("once", [batch]),
        ("halves", [batch.filter(F.col("sale_id") < middle), batch.filter(~(F.col("sale_id") < middle) | F.col("sale_id").isNull())]),
    ):
        warehouse = Warehouse(spark, str(tmp_path / label))
        copy_tables(spark, {n: read_table(spark, odd, n) for n in STAR_TABLES}, warehouse)
        dims = {n: warehouse.read(n) for n in set(FOREIGN_KEYS.values())}
        for i, part in enumerate(parts):
            load.load_fact_batch(warehouse, part, dims, f"{label}{i}")
        results.append(sorted(tuple(r) for r in warehouse.read("fact_sales").collect()))
    assert results[0] == results[1]


def test_partition_sizing():
    assert shuffle_partitions_for(100 * 1024**4) == 409600
    assert shuffle_partitions_for(1) == 1
