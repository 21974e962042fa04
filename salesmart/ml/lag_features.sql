-- Modeling table with the revenue of the previous one and two rows of the region.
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
)
SELECT m.*,
           CASE WHEN region IS NOT NULL THEN LAG(total_revenue, 1) OVER w END AS revenue_lag1,
           CASE WHEN region IS NOT NULL THEN LAG(total_revenue, 2) OVER w END AS revenue_lag2
    FROM m
    WINDOW w AS (PARTITION BY region ORDER BY year NULLS LAST, quarter NULLS LAST, month NULLS LAST,
                 market_potential NULLS LAST, category NULLS LAST, performance_tier NULLS LAST)
