-- Revenue, marketing and ROI per territory region, best ROI first.
SELECT t.region, SUM(f.revenue) AS total_revenue, SUM(f.marketing_spend) AS total_marketing,
       CAST(SUM(f.revenue) AS DOUBLE) / NULLIF(CAST(SUM(f.marketing_spend) AS DOUBLE), 0) AS roi
FROM fact_sales f JOIN dim_territory t ON f.territory_key = t.territory_key
GROUP BY t.region
ORDER BY roi DESC NULLS FIRST, t.region NULLS LAST
