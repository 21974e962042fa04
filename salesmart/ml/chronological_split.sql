-- 80/20 split of the complete model rows by position in time order.
WITH m AS (
    SELECT d.year, d.quarter, d.month, t.region, t.market_potential, p.category, r.performance_tier,
           COUNT(DISTINCT f.sale_id) AS transaction_count,
           SUM(f.revenue) AS total_revenue,
           SUM(f.quantity_sold) AS total_quantity,
           CAST(SUM(f.discount_percent) AS DOUBLE) / NULLIF(COUNT(f.discount_percent), 0) AS avg_discount,
           SUM(f.marketing_spend) AS total_marketing,
           COUNT(DISTINCT f.doctor_key) AS unique_doctors
    FROM fact_sales f
    JOIN dim_date d ON f.date_key = d.date_key
    JOIN dim_territory t ON f.territory_key = t.territory_key
    JOIN dim_product p ON f.product_key = p.product_key
    JOIN dim_sales_rep r ON f.rep_key = r.rep_key
    GROUP BY d.year, d.quarter, d.month, t.region, t.market_potential, p.category, r.performance_tier
),
l AS (
    SELECT m.*,
           CASE WHEN region IS NOT NULL THEN LAG(total_revenue, 1) OVER w END AS revenue_lag1,
           CASE WHEN region IS NOT NULL THEN LAG(total_revenue, 2) OVER w END AS revenue_lag2
    FROM m
    WINDOW w AS (PARTITION BY region ORDER BY year NULLS LAST, quarter NULLS LAST, month NULLS LAST,
                 market_potential NULLS LAST, category NULLS LAST, performance_tier NULLS LAST)
),
c AS (
    SELECT * FROM l
    WHERE year IS NOT NULL AND quarter IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL
      AND market_potential IS NOT NULL AND category IS NOT NULL AND performance_tier IS NOT NULL
      AND transaction_count IS NOT NULL AND total_revenue IS NOT NULL AND total_quantity IS NOT NULL
      AND avg_discount IS NOT NULL AND total_marketing IS NOT NULL AND unique_doctors IS NOT NULL
      AND revenue_lag1 IS NOT NULL AND revenue_lag2 IS NOT NULL
),
p AS (
    SELECT c.*, ROW_NUMBER() OVER (ORDER BY year, quarter, month, region, market_potential, category, performance_tier) AS pos, COUNT(*) OVER () AS n FROM c
)
SELECT year, quarter, month, region, market_potential, category, performance_tier,
       CASE WHEN pos <= FLOOR(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM p
