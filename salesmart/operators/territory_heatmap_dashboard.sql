-- Revenue and revenue per 1,000 residents per distinct territory; no date join.
SELECT t.territory_name, t.region, SUM(f.revenue) AS total_revenue, t.market_potential,
       CAST(SUM(f.revenue) AS DOUBLE) / NULLIF(CAST(t.population AS DOUBLE), 0) * 1000 AS revenue_per_1k_population
FROM fact_sales f JOIN dim_territory t ON f.territory_key = t.territory_key
GROUP BY t.territory_name, t.region, t.market_potential, t.population
