"""Quality checks, derivations and estimates."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from tables import duck, rows_match
from salesmart.operators import check_sql, derive
from salesmart.plans import checks as jobs
from salesmart.plans import reports

EXACT = {
    "key_violations": jobs.key_violations,
    "orphan_facts": jobs.orphan_facts,
    "conform_to_schema": jobs.conform_to_schema,
    "integrity_summary": jobs.integrity_summary,
    "high_water_mark": jobs.high_water_mark,
    "net_revenue": jobs.net_revenue,
    "revenue_reconciliation": jobs.revenue_reconciliation,
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = EXACT[name](spark, path).collect()
    expected = duck(path).execute(check_sql(name)).fetchall()
    rows_match(got, expected)


def test_net_revenue_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 1, Decimal("0.25"), Decimal("50.00")), (2, -3, Decimal("10.00"), Decimal("0.00")),
         (3, None, Decimal("1.00"), Decimal("1.00"))],
        "sale_id long, quantity_sold int, unit_price decimal(10,2), discount_percent decimal(5,2)",
    )
    fact = df.select("sale_id", "quantity_sold", "discount_percent").withColumn("product_key", df.sale_id)
    product = df.select(df.sale_id.alias("product_key"), "unit_price")
    got = {r.sale_id: r.revenue for r in derive.net_revenue(fact, product).collect()}
    assert got == {1: Decimal("0.12"), 2: Decimal("-30.00"), 3: None}


def test_calendar_matches_stored_calendar(spark, sf001):
    rebuilt = jobs.calendar_dimension(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/dim_date.parquet")
    assert rebuilt.count() == stored.count() == 731
    assert rebuilt.exceptAll(stored.select(*rebuilt.columns)).count() == 0
    rows = {r.date_key: r for r in rebuilt.filter("date_key in (1, 425, 731)").collect()}
    assert rows[1].date == dt.date(2023, 1, 1) and rows[1].day_of_week == 6 and rows[1].is_weekend
    assert rows[425].date == dt.date(2024, 2, 29) and rows[425].day_of_week == 3
    assert rows[731].month_name == "December" and rows[731].day_of_week == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_coverage_estimates_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r.rep_key: r.unique_doctors_covered for r in reports.rep_performance(spark, path).collect()}
    est = {r.rep_key: r.estimated_doctors for r in jobs.rep_doctor_coverage_approx(spark, path).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prescriber_estimates_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    sql = """SELECT p.product_name, p.category, COUNT(DISTINCT f.doctor_key), SUM(f.revenue)
             FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2"""
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(path).execute(sql).fetchall()}
    est = {(r[0], r[1]): (r[2], r[3]) for r in jobs.product_prescribers_approx(spark, path).collect()}
    assert set(est) == set(exact)
    for k, (n, revenue) in exact.items():
        assert abs(est[k][0] - n) <= 0.05 * n
        assert est[k][1] == revenue


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quartile_estimates_within_rank_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    values = sorted(
        float(r.total_revenue) for r in reports.rep_performance(spark, path).collect()
        if r.total_revenue is not None
    )
    n = len(values)
    row = jobs.rep_revenue_quartiles_approx(spark, path).first()
    for q, got in ((0.25, row.p25), (0.75, row.p75)):
        lo = min(max(math.floor((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert values[lo - 1] <= got <= values[hi - 1]
