-- Regional quarters with growth over the previous quarter with sales.
WITH q AS (
    SELECT d.year, d.quarter, t.region,
           SUM(f.revenue) AS quarterly_revenue,
           SUM(f.quantity_sold) AS quarterly_units,
           COUNT(DISTINCT f.rep_key) AS active_reps,
           SUM(f.marketing_spend) AS quarterly_marketing
    FROM fact_sales f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_territory t ON f.territory_key = t.territory_key
    GROUP BY d.year, d.quarter, t.region
),
l AS (
    SELECT q.*, LAG(quarterly_revenue) OVER (PARTITION BY region ORDER BY year, quarter) AS prev_quarter_revenue
    FROM q
)
SELECT l.*,
       CAST(quarterly_revenue - prev_quarter_revenue AS DOUBLE)
         / NULLIF(CAST(prev_quarter_revenue AS DOUBLE), 0) * 100 AS qoq_growth_rate,
       CAST(quarterly_revenue AS DOUBLE) / NULLIF(CAST(quarterly_marketing AS DOUBLE), 0) AS marketing_efficiency
FROM l
