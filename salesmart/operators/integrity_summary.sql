-- Key, reference and type violations per table, check and column.
SELECT * FROM (
    SELECT 'dim_date' AS table_name, 'null_key' AS check_name, 'date_key' AS column_name,
           COUNT(*) FILTER (WHERE date_key IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM dim_date
    UNION ALL
    SELECT 'dim_date', 'duplicate_key', 'date_key',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM dim_date)
    UNION ALL
    SELECT 'dim_date', 'too_long', 'month_name', COUNT(*) FILTER (WHERE length(month_name) > 20), COUNT(*) FROM dim_date
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, 'null_key' AS check_name, 'rep_key' AS column_name,
           COUNT(*) FILTER (WHERE rep_key IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep', 'duplicate_key', 'rep_key',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dim_sales_rep WHERE rep_key IS NOT NULL GROUP BY rep_key HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM dim_sales_rep)
    UNION ALL
    SELECT 'dim_sales_rep', 'too_long', 'rep_name', COUNT(*) FILTER (WHERE length(rep_name) > 100), COUNT(*) FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep', 'too_long', 'region', COUNT(*) FILTER (WHERE length(region) > 50), COUNT(*) FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep', 'too_long', 'team', COUNT(*) FILTER (WHERE length(team) > 50), COUNT(*) FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep', 'too_long', 'performance_tier', COUNT(*) FILTER (WHERE length(performance_tier) > 20), COUNT(*) FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'null_key' AS check_name, 'doctor_key' AS column_name,
           COUNT(*) FILTER (WHERE doctor_key IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor', 'duplicate_key', 'doctor_key',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dim_doctor WHERE doctor_key IS NOT NULL GROUP BY doctor_key HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM dim_doctor)
    UNION ALL
    SELECT 'dim_doctor', 'too_long', 'doctor_name', COUNT(*) FILTER (WHERE length(doctor_name) > 100), COUNT(*) FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor', 'too_long', 'specialty', COUNT(*) FILTER (WHERE length(specialty) > 100), COUNT(*) FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor', 'too_long', 'hospital', COUNT(*) FILTER (WHERE length(hospital) > 100), COUNT(*) FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor', 'too_long', 'city', COUNT(*) FILTER (WHERE length(city) > 100), COUNT(*) FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor', 'too_long', 'prescription_volume', COUNT(*) FILTER (WHERE length(prescription_volume) > 20), COUNT(*) FROM dim_doctor
    UNION ALL
    SELECT 'dim_product' AS table_name, 'null_key' AS check_name, 'product_key' AS column_name,
           COUNT(*) FILTER (WHERE product_key IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM dim_product
    UNION ALL
    SELECT 'dim_product', 'duplicate_key', 'product_key',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM dim_product)
    UNION ALL
    SELECT 'dim_product', 'too_long', 'product_name', COUNT(*) FILTER (WHERE length(product_name) > 100), COUNT(*) FROM dim_product
    UNION ALL
    SELECT 'dim_product', 'too_long', 'category', COUNT(*) FILTER (WHERE length(category) > 100), COUNT(*) FROM dim_product
    UNION ALL
    SELECT 'dim_product', 'too_long', 'patent_status', COUNT(*) FILTER (WHERE length(patent_status) > 50), COUNT(*) FROM dim_product
    UNION ALL
    SELECT 'dim_territory' AS table_name, 'null_key' AS check_name, 'territory_key' AS column_name,
           COUNT(*) FILTER (WHERE territory_key IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM dim_territory
    UNION ALL
    SELECT 'dim_territory', 'duplicate_key', 'territory_key',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dim_territory WHERE territory_key IS NOT NULL GROUP BY territory_key HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM dim_territory)
    UNION ALL
    SELECT 'dim_territory', 'too_long', 'territory_name', COUNT(*) FILTER (WHERE length(territory_name) > 100), COUNT(*) FROM dim_territory
    UNION ALL
    SELECT 'dim_territory', 'too_long', 'region', COUNT(*) FILTER (WHERE length(region) > 50), COUNT(*) FROM dim_territory
    UNION ALL
    SELECT 'dim_territory', 'too_long', 'state', COUNT(*) FILTER (WHERE length(state) > 5), COUNT(*) FROM dim_territory
    UNION ALL
    SELECT 'dim_territory', 'too_long', 'market_potential', COUNT(*) FILTER (WHERE length(market_potential) > 20), COUNT(*) FROM dim_territory
    UNION ALL
    SELECT 'fact_sales' AS table_name, 'null_key' AS check_name, 'sale_id' AS column_name,
           COUNT(*) FILTER (WHERE sale_id IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'duplicate_key', 'sale_id',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM fact_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM fact_sales)
    UNION ALL
    SELECT 'fact_sales', 'orphan', 'date_key',
           COUNT(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)),
           COUNT(*) FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'orphan', 'rep_key',
           COUNT(*) FILTER (WHERE rep_key IS NOT NULL AND rep_key NOT IN (SELECT rep_key FROM dim_sales_rep WHERE rep_key IS NOT NULL)),
           COUNT(*) FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'orphan', 'doctor_key',
           COUNT(*) FILTER (WHERE doctor_key IS NOT NULL AND doctor_key NOT IN (SELECT doctor_key FROM dim_doctor WHERE doctor_key IS NOT NULL)),
           COUNT(*) FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'orphan', 'product_key',
           COUNT(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)),
           COUNT(*) FROM fact_sales
    UNION ALL
    SELECT 'fact_sales', 'orphan', 'territory_key',
           COUNT(*) FILTER (WHERE territory_key IS NOT NULL AND territory_key NOT IN (SELECT territory_key FROM dim_territory WHERE territory_key IS NOT NULL)),
           COUNT(*) FROM fact_sales
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, 'null_key' AS check_name, 'sale_id' AS column_name,
           COUNT(*) FILTER (WHERE sale_id IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'duplicate_key', 'sale_id',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM fact_sales_batch WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM fact_sales_batch)
    UNION ALL
    SELECT 'fact_sales_batch', 'overflow', 'quantity_sold', COUNT(*) FILTER (WHERE quantity_sold > 2147483647 OR quantity_sold < -2147483648), COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'overflow', 'revenue', COUNT(*) FILTER (WHERE isnan(revenue) OR isinf(revenue) OR abs(round(revenue, 2)) >= 10000000000), COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'overflow', 'discount_percent', COUNT(*) FILTER (WHERE isnan(discount_percent) OR isinf(discount_percent) OR abs(round(discount_percent, 2)) >= 1000), COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'overflow', 'marketing_spend', COUNT(*) FILTER (WHERE isnan(marketing_spend) OR isinf(marketing_spend) OR abs(round(marketing_spend, 2)) >= 100000000), COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'orphan', 'date_key',
           COUNT(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)),
           COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'orphan', 'rep_key',
           COUNT(*) FILTER (WHERE rep_key IS NOT NULL AND rep_key NOT IN (SELECT rep_key FROM dim_sales_rep WHERE rep_key IS NOT NULL)),
           COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'orphan', 'doctor_key',
           COUNT(*) FILTER (WHERE doctor_key IS NOT NULL AND doctor_key NOT IN (SELECT doctor_key FROM dim_doctor WHERE doctor_key IS NOT NULL)),
           COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'orphan', 'product_key',
           COUNT(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)),
           COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch', 'orphan', 'territory_key',
           COUNT(*) FILTER (WHERE territory_key IS NOT NULL AND territory_key NOT IN (SELECT territory_key FROM dim_territory WHERE territory_key IS NOT NULL)),
           COUNT(*) FROM fact_sales_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'null_key' AS check_name, 'doctor_key' AS column_name,
           COUNT(*) FILTER (WHERE doctor_key IS NULL) AS violating_rows, COUNT(*) AS total_rows FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch', 'duplicate_key', 'doctor_key',
           (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM dim_doctor_batch WHERE doctor_key IS NOT NULL GROUP BY doctor_key HAVING COUNT(*) > 1)),
           (SELECT COUNT(*) FROM dim_doctor_batch)
    UNION ALL
    SELECT 'dim_doctor_batch', 'too_long', 'doctor_name', COUNT(*) FILTER (WHERE length(doctor_name) > 100), COUNT(*) FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch', 'too_long', 'specialty', COUNT(*) FILTER (WHERE length(specialty) > 100), COUNT(*) FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch', 'too_long', 'hospital', COUNT(*) FILTER (WHERE length(hospital) > 100), COUNT(*) FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch', 'too_long', 'city', COUNT(*) FILTER (WHERE length(city) > 100), COUNT(*) FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch', 'too_long', 'prescription_volume', COUNT(*) FILTER (WHERE length(prescription_volume) > 20), COUNT(*) FROM dim_doctor_batch
) WHERE violating_rows > 0
