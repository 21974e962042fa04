-- Per-territory sales with coverage, active quarters and market fit.
WITH t AS (
    SELECT tr.territory_key, tr.territory_name, tr.region, tr.state, tr.population, tr.market_potential,
           COUNT(DISTINCT f.doctor_key) AS doctors_covered,
           SUM(f.revenue) AS total_revenue,
           SUM(f.quantity_sold) AS total_units,
           CAST(SUM(f.revenue) AS DOUBLE) / COUNT(f.revenue) AS avg_sale_value,
           COUNT(DISTINCT CAST(d.year AS VARCHAR) || '-' || CAST(d.quarter AS VARCHAR)) AS quarters_active
    FROM fact_sales f
    JOIN dim_territory tr ON f.territory_key = tr.territory_key
    JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY tr.territory_key, tr.territory_name, tr.region, tr.state, tr.population, tr.market_potential
),
m AS (SELECT CAST(SUM(total_revenue) AS DOUBLE) / COUNT(total_revenue) AS mean_revenue FROM t)
SELECT t.*,
       CAST(t.total_revenue AS DOUBLE) / NULLIF(CAST(t.population AS DOUBLE), 0) * 1000 AS revenue_per_1k_population,
       CASE WHEN t.market_potential = 'High' AND CAST(t.total_revenue AS DOUBLE) < m.mean_revenue THEN 'Underutilized'
            WHEN t.market_potential = 'Low' AND CAST(t.total_revenue AS DOUBLE) > m.mean_revenue THEN 'Overperforming'
            ELSE 'Expected' END AS market_alignment
FROM t CROSS JOIN m
