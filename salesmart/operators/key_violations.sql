-- NULL and repeated key values of every table.
    SELECT 'dim_date' AS table_name, date_key AS key_value, COUNT(*) AS row_count
    FROM dim_date GROUP BY date_key HAVING date_key IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, rep_key AS key_value, COUNT(*) AS row_count
    FROM dim_sales_rep GROUP BY rep_key HAVING rep_key IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'dim_doctor' AS table_name, doctor_key AS key_value, COUNT(*) AS row_count
    FROM dim_doctor GROUP BY doctor_key HAVING doctor_key IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'dim_product' AS table_name, product_key AS key_value, COUNT(*) AS row_count
    FROM dim_product GROUP BY product_key HAVING product_key IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'dim_territory' AS table_name, territory_key AS key_value, COUNT(*) AS row_count
    FROM dim_territory GROUP BY territory_key HAVING territory_key IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'fact_sales' AS table_name, sale_id AS key_value, COUNT(*) AS row_count
    FROM fact_sales GROUP BY sale_id HAVING sale_id IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, sale_id AS key_value, COUNT(*) AS row_count
    FROM fact_sales_batch GROUP BY sale_id HAVING sale_id IS NULL OR COUNT(*) > 1
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, doctor_key AS key_value, COUNT(*) AS row_count
    FROM dim_doctor_batch GROUP BY doctor_key HAVING doctor_key IS NULL OR COUNT(*) > 1
