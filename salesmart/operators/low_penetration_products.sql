-- Top five revenue products among those with fewer than 50 prescribers.
SELECT p.product_name, p.category, COUNT(DISTINCT f.doctor_key) AS prescriber_count, SUM(f.revenue) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_name, p.category
HAVING COUNT(DISTINCT f.doctor_key) < 50
ORDER BY total_revenue DESC NULLS FIRST, p.product_name NULLS LAST, p.category NULLS LAST
LIMIT 5
