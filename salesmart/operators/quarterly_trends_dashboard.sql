-- Revenue, marketing and ROI per region and quarter, in time order.
SELECT CAST(d.year AS VARCHAR) || '-Q' || CAST(d.quarter AS VARCHAR) AS period, t.region,
       SUM(f.revenue) AS quarterly_revenue, SUM(f.marketing_spend) AS quarterly_marketing,
       CAST(SUM(f.revenue) AS DOUBLE) / NULLIF(CAST(SUM(f.marketing_spend) AS DOUBLE), 0) AS roi
FROM fact_sales f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_territory t ON f.territory_key = t.territory_key
GROUP BY d.year, d.quarter, t.region
ORDER BY d.year NULLS LAST, d.quarter NULLS LAST, t.region NULLS LAST
