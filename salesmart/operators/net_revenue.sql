-- List-price revenue of each sale, exact, rounded half to even to cents.
SELECT f.sale_id, f.product_key, f.quantity_sold, f.discount_percent,
       CAST(round_even(f.quantity_sold * p.unit_price * (1 - f.discount_percent * 0.01), 2) AS DECIMAL(12,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
