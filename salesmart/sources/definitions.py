"""SQL definitions of the star's tables and analytic views.

Spark keeps the text of a SQL view and plans it anew for every query, so these
views always read the files that are there. The results are those of
:mod:`salesmart.operators.views`.

A rank over all reps would sort them in one task. So reps are first counted by
steps of their value, 64 to each doubling; a rep's rank is the number of reps
in higher steps plus its rank within its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from salesmart.schema import STAR_TABLES
from salesmart.sources.warehouse import Warehouse

#: The step of a missing value, which ranks first.
TOP_STEP = 1 << 40


def table_sql(spark: SparkSession, folder: str, name: str) -> str:
    """Reads ``<folder>/<name>.parquet``, leaving out files a merge replaced."""
    return Warehouse(spark, folder).select_sql(name)


def _step(value: str) -> str:
    number = f"CAST({value} AS DOUBLE)"
    return f"coalesce(CAST(floor(64 * sign({number}) * log2(1 + abs({number}))) AS BIGINT), {TOP_STEP})"


def _steps(rows: str, value: str) -> str:
    """Per step of ``value``: rows above it, and rows in all without a value and with one."""
    return f"""
        SELECT step, coalesce(sum(n) OVER (ORDER BY step DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
               sum(if(step = {TOP_STEP}, n, 0)) OVER () AS missing,
               sum(if(step = {TOP_STEP}, 0, n)) OVER () AS present
        FROM (SELECT {_step(value)} AS step, count(*) AS n FROM {rows} GROUP BY 1)"""


def _mean(value: str) -> str:
    return f"try_divide(CAST(sum({value}) AS DOUBLE), CAST(count({value}) AS DOUBLE))"


def _ratio(a: str, b: str) -> str:
    return f"try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"


# A revenue is at or above an interpolated quantile if no more reps earn more than lie above that quantile.
REP_PERFORMANCE = f"""
WITH reps AS (
    SELECT rep_key, rep_name, region, team, performance_tier, experience_years, earned.* EXCEPT (rep_key),
           {_ratio("total_revenue", "total_marketing_spend")} AS marketing_roi
    FROM (SELECT rep_key, count(sale_id) AS total_transactions, count(DISTINCT doctor_key) AS unique_doctors_covered,
                 sum(revenue) AS total_revenue, {_mean("revenue")} AS avg_transaction_value,
                 sum(quantity_sold) AS total_units_sold, sum(marketing_spend) AS total_marketing_spend
          FROM fact_sales GROUP BY rep_key) earned
    JOIN dim_sales_rep USING (rep_key)
), by_revenue AS ({_steps("reps", "total_revenue")}
), by_roi AS ({_steps("reps", "marketing_roi")}
), ranked AS (
    SELECT reps.*, v.missing, v.present,
           v.above + rank() OVER (PARTITION BY v.step ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
           r.above + rank() OVER (PARTITION BY r.step ORDER BY marketing_roi DESC NULLS FIRST) AS roi_rank
    FROM reps JOIN by_revenue v ON v.step = {_step("total_revenue")} JOIN by_roi r ON r.step = {_step("marketing_roi")}
)
SELECT * EXCEPT (missing, present),
       CASE WHEN total_revenue IS NULL THEN 'Underperformer'
            WHEN revenue_rank - missing <= present - ceil(0.75D * (present - 1)) THEN 'Top Performer'
            WHEN revenue_rank - missing <= present - ceil(0.25D * (present - 1)) THEN 'Average Performer'
            ELSE 'Underperformer' END AS performance_category
FROM ranked"""

TERRITORY_ANALYSIS = f"""
SELECT * EXCEPT (mean_revenue), {_ratio("total_revenue", "population")} * 1000 AS revenue_per_1k_population,
       CASE WHEN market_potential = 'High' AND CAST(total_revenue AS DOUBLE) < mean_revenue THEN 'Underutilized'
            WHEN market_potential = 'Low' AND CAST(total_revenue AS DOUBLE) > mean_revenue THEN 'Overperforming'
            ELSE 'Expected' END AS market_alignment
FROM (SELECT territory_key, territory_name, region, state, population, market_potential, sold.* EXCEPT (territory_key),
             {_ratio("sum(total_revenue) OVER ()", "count(total_revenue) OVER ()")} AS mean_revenue
      FROM (SELECT territory_key, count(DISTINCT doctor_key) AS doctors_covered, sum(revenue) AS total_revenue,
                   sum(quantity_sold) AS total_units, {_mean("revenue")} AS avg_sale_value,
                   count(DISTINCT year, quarter) AS quarters_active
            FROM fact_sales JOIN dim_date USING (date_key) GROUP BY territory_key) sold
      JOIN dim_territory USING (territory_key))"""

DOCTOR_INSIGHTS = f"""
SELECT doctor_key, doctor_name, specialty, prescription_volume,
       coalesce(prescription_count, 0) AS prescription_count,
       coalesce(unique_products_prescribed, 0) AS unique_products_prescribed,
       total_prescription_value, avg_quantity_per_prescription,
       coalesce(reps_interacted_with, 0) AS reps_interacted_with, last_prescription_date,
       datediff({{as_of}}, last_prescription_date) AS days_since_last_prescription
FROM dim_doctor LEFT JOIN (
    SELECT doctor_key, count(sale_id) AS prescription_count, count(DISTINCT product_key) AS unique_products_prescribed,
           sum(revenue) AS total_prescription_value, {_mean("quantity_sold")} AS avg_quantity_per_prescription,
           count(DISTINCT rep_key) AS reps_interacted_with, max(date) AS last_prescription_date
    FROM fact_sales LEFT JOIN dim_date USING (date_key) GROUP BY doctor_key) USING (doctor_key)"""

PRODUCT_PERFORMANCE = f"""
SELECT *, {_ratio("total_revenue", "sum(total_revenue) OVER (PARTITION BY category)")} AS category_revenue_share,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS FIRST) AS BIGINT) AS rank_in_category
FROM (SELECT category, product_name, unit_price, patent_status, sum(revenue) AS total_revenue,
             sum(quantity_sold) AS total_units_sold, {_mean("discount_percent")} AS avg_discount,
             count(DISTINCT doctor_key) AS unique_prescribers
      FROM fact_sales JOIN dim_product USING (product_key) GROUP BY ALL)"""

QUARTERLY_TRENDS = f"""
SELECT *, {_ratio("quarterly_revenue - prev_quarter_revenue", "prev_quarter_revenue")} * 100 AS qoq_growth_rate,
       {_ratio("quarterly_revenue", "quarterly_marketing")} AS marketing_efficiency
FROM (SELECT *, lag(quarterly_revenue) OVER (PARTITION BY region ORDER BY year NULLS LAST, quarter NULLS LAST) AS prev_quarter_revenue
      FROM (SELECT year, quarter, region, sum(revenue) AS quarterly_revenue, sum(quantity_sold) AS quarterly_units,
                   count(DISTINCT rep_key) AS active_reps, sum(marketing_spend) AS quarterly_marketing
            FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key) GROUP BY ALL))"""

VIEWS = {
    "vw_rep_performance": REP_PERFORMANCE,
    "vw_territory_analysis": TERRITORY_ANALYSIS,
    "vw_doctor_insights": DOCTOR_INSIGHTS,
    "vw_product_performance": PRODUCT_PERFORMANCE,
    "vw_quarterly_trends": QUARTERLY_TRENDS,
}


def definitions(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> dict[str, str]:
    """The definition of every table and view of the star in ``folder``.

    Recency of doctors is measured to ``as_of``, by default the day after the
    last date of the calendar.
    """
    day = f"DATE'{as_of}'" if as_of else "(SELECT date_add(max(date), 1) FROM dim_date)"
    tables = {name: table_sql(spark, folder, name) for name in STAR_TABLES}
    return tables | {name: sql.replace("{as_of}", day) for name, sql in VIEWS.items()}
