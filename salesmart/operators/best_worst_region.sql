-- First and last region of the ROI ranking.
WITH r AS (
    SELECT t.region,
           CAST(SUM(f.revenue) AS DOUBLE) / NULLIF(CAST(SUM(f.marketing_spend) AS DOUBLE), 0) AS roi
    FROM fact_sales f JOIN dim_territory t ON f.territory_key = t.territory_key
    GROUP BY t.region
),
o AS (
    SELECT region, ROW_NUMBER() OVER (ORDER BY roi DESC NULLS FIRST, region NULLS LAST) AS pos,
           COUNT(*) OVER () AS n
    FROM r
)
SELECT MAX(CASE WHEN pos = 1 THEN region END) AS best_region,
       MAX(CASE WHEN pos = n THEN region END) AS worst_region
FROM o HAVING COUNT(*) > 0
