-- Sales whose recorded revenue differs from list-price revenue.
WITH l AS (
    SELECT f.sale_id, f.product_key, f.revenue,
           CAST(round_even(f.quantity_sold * p.unit_price * (1 - f.discount_percent * 0.01), 2) AS DECIMAL(12,2)) AS list_revenue
    FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
)
SELECT sale_id, product_key, revenue, list_revenue, revenue - list_revenue AS difference
FROM l WHERE revenue IS NOT NULL AND list_revenue IS NOT NULL AND revenue <> list_revenue
