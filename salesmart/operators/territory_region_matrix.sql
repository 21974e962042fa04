-- Territory by region revenue matrix for the five region values of the star.
WITH h AS (
    SELECT t.territory_name, t.region, SUM(f.revenue) AS total_revenue
    FROM fact_sales f JOIN dim_territory t ON f.territory_key = t.territory_key
    GROUP BY t.territory_name, t.region, t.market_potential, t.population
)
SELECT territory_name,
       SUM(CASE WHEN region = 'Central' THEN COALESCE(total_revenue, 0) ELSE 0 END) AS "Central",
       SUM(CASE WHEN region = 'East' THEN COALESCE(total_revenue, 0) ELSE 0 END) AS "East",
       SUM(CASE WHEN region = 'North' THEN COALESCE(total_revenue, 0) ELSE 0 END) AS "North",
       SUM(CASE WHEN region = 'South' THEN COALESCE(total_revenue, 0) ELSE 0 END) AS "South",
       SUM(CASE WHEN region = 'West' THEN COALESCE(total_revenue, 0) ELSE 0 END) AS "West"
FROM h WHERE territory_name IS NOT NULL AND region IS NOT NULL
GROUP BY territory_name
