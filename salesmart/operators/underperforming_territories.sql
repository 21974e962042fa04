-- High-potential territory groups under 70% of their tier's mean revenue.
WITH g AS (
    SELECT t.territory_name, t.region, t.market_potential, SUM(f.revenue) AS total_revenue
    FROM fact_sales f JOIN dim_territory t ON f.territory_key = t.territory_key
    GROUP BY t.territory_name, t.region, t.market_potential
),
s AS (
    SELECT g.*, CAST(SUM(total_revenue) OVER (PARTITION BY market_potential) AS DOUBLE)
                / NULLIF(COUNT(total_revenue) OVER (PARTITION BY market_potential), 0) AS avg_revenue_by_potential
    FROM g
)
SELECT territory_name, region, total_revenue, avg_revenue_by_potential
FROM s WHERE market_potential = 'High' AND CAST(total_revenue AS DOUBLE) < 0.7 * avg_revenue_by_potential
