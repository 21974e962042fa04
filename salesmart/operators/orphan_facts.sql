-- Fact and batch rows whose foreign key has no dimension row.
SELECT 'fact_sales' AS source_table, f.sale_id, 'date_key' AS key_column, f.date_key AS key_value
FROM fact_sales f WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL
SELECT 'fact_sales' AS source_table, f.sale_id, 'rep_key' AS key_column, f.rep_key AS key_value
FROM fact_sales f WHERE f.rep_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_rep d WHERE d.rep_key = f.rep_key)
UNION ALL
SELECT 'fact_sales' AS source_table, f.sale_id, 'doctor_key' AS key_column, f.doctor_key AS key_value
FROM fact_sales f WHERE f.doctor_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_doctor d WHERE d.doctor_key = f.doctor_key)
UNION ALL
SELECT 'fact_sales' AS source_table, f.sale_id, 'product_key' AS key_column, f.product_key AS key_value
FROM fact_sales f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL
SELECT 'fact_sales' AS source_table, f.sale_id, 'territory_key' AS key_column, f.territory_key AS key_value
FROM fact_sales f WHERE f.territory_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_territory d WHERE d.territory_key = f.territory_key)
UNION ALL
SELECT 'fact_sales_batch' AS source_table, f.sale_id, 'date_key' AS key_column, f.date_key AS key_value
FROM fact_sales_batch f WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
UNION ALL
SELECT 'fact_sales_batch' AS source_table, f.sale_id, 'rep_key' AS key_column, f.rep_key AS key_value
FROM fact_sales_batch f WHERE f.rep_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_rep d WHERE d.rep_key = f.rep_key)
UNION ALL
SELECT 'fact_sales_batch' AS source_table, f.sale_id, 'doctor_key' AS key_column, f.doctor_key AS key_value
FROM fact_sales_batch f WHERE f.doctor_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_doctor d WHERE d.doctor_key = f.doctor_key)
UNION ALL
SELECT 'fact_sales_batch' AS source_table, f.sale_id, 'product_key' AS key_column, f.product_key AS key_value
FROM fact_sales_batch f WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL
SELECT 'fact_sales_batch' AS source_table, f.sale_id, 'territory_key' AS key_column, f.territory_key AS key_value
FROM fact_sales_batch f WHERE f.territory_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_territory d WHERE d.territory_key = f.territory_key)
