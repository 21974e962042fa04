-- Per-product (by attributes) totals, category share and rank.
WITH g AS (
    SELECT p.category, p.product_name, p.unit_price, p.patent_status,
           SUM(f.revenue) AS total_revenue,
           SUM(f.quantity_sold) AS total_units_sold,
           CAST(SUM(f.discount_percent) AS DOUBLE) / NULLIF(COUNT(f.discount_percent), 0) AS avg_discount,
           COUNT(DISTINCT f.doctor_key) AS unique_prescribers
    FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY p.category, p.product_name, p.unit_price, p.patent_status
)
SELECT g.*,
       CAST(total_revenue AS DOUBLE)
         / NULLIF(CAST(SUM(total_revenue) OVER (PARTITION BY category) AS DOUBLE), 0) AS category_revenue_share,
       RANK() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS FIRST) AS rank_in_category
FROM g
