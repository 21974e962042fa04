"""Four views against their DuckDB statements, on the clean and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tables import duck, rows_match
from salesmart.operators import check_sql, views
from salesmart.star import Star

AS_OF = dt.date(2025, 1, 1)


def build(name, star):
    if name == "territory_analysis":
        return views.territory_analysis(star.fact_sales, star.dim_territory, star.dim_date)
    if name == "doctor_insights":
        return views.doctor_insights(star.dim_doctor, star.fact_sales, star.dim_date, AS_OF)
    if name == "product_performance":
        return views.product_performance(star.fact_sales, star.dim_product)
    return views.quarterly_trends(star.fact_sales, star.dim_date, star.dim_territory)


VIEWS = [
    "territory_analysis",
    "doctor_insights",
    "product_performance",
    "quarterly_trends",
]


@pytest.mark.parametrize("name", VIEWS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_view_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    got = build(name, Star.read(spark, path))
    expected = duck(path).execute(check_sql(name)).fetchall()
    rows_match(got.collect(), expected)
