-- Largest loaded sale id, 0 when there is none.
SELECT COALESCE(MAX(sale_id), 0) AS mark FROM fact_sales
