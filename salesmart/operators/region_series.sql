-- One (period, revenue) series per non-NULL region, sorted by period; entries
-- whose period is NULL (a missing year or quarter) are ordered by revenue.
WITH q AS (
    SELECT CAST(d.year AS VARCHAR) || '-Q' || CAST(d.quarter AS VARCHAR) AS period, t.region,
           SUM(f.revenue) AS quarterly_revenue
    FROM fact_sales f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_territory t ON f.territory_key = t.territory_key
    GROUP BY d.year, d.quarter, t.region
)
SELECT region, list({'period': period, 'quarterly_revenue': quarterly_revenue} ORDER BY period NULLS FIRST, quarterly_revenue NULLS FIRST) AS series
FROM q WHERE region IS NOT NULL GROUP BY region
