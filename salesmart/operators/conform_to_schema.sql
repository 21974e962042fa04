-- NULL keys, over-long strings and numeric overflow per table and column.
SELECT * FROM (
    SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE date_key IS NULL) AS violation_count FROM dim_date
    UNION ALL
    SELECT 'dim_date' AS table_name, 'date' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE date IS NULL) AS violation_count FROM dim_date
    UNION ALL
    SELECT 'dim_date' AS table_name, 'month_name' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(month_name) > 20) AS violation_count FROM dim_date
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, 'rep_key' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE rep_key IS NULL) AS violation_count FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, 'rep_name' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(rep_name) > 100) AS violation_count FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, 'region' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(region) > 50) AS violation_count FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, 'team' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(team) > 50) AS violation_count FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_sales_rep' AS table_name, 'performance_tier' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(performance_tier) > 20) AS violation_count FROM dim_sales_rep
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'doctor_key' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE doctor_key IS NULL) AS violation_count FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'doctor_name' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(doctor_name) > 100) AS violation_count FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'specialty' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(specialty) > 100) AS violation_count FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'hospital' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(hospital) > 100) AS violation_count FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'city' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(city) > 100) AS violation_count FROM dim_doctor
    UNION ALL
    SELECT 'dim_doctor' AS table_name, 'prescription_volume' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(prescription_volume) > 20) AS violation_count FROM dim_doctor
    UNION ALL
    SELECT 'dim_product' AS table_name, 'product_key' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE product_key IS NULL) AS violation_count FROM dim_product
    UNION ALL
    SELECT 'dim_product' AS table_name, 'product_name' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(product_name) > 100) AS violation_count FROM dim_product
    UNION ALL
    SELECT 'dim_product' AS table_name, 'category' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(category) > 100) AS violation_count FROM dim_product
    UNION ALL
    SELECT 'dim_product' AS table_name, 'patent_status' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(patent_status) > 50) AS violation_count FROM dim_product
    UNION ALL
    SELECT 'dim_territory' AS table_name, 'territory_key' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE territory_key IS NULL) AS violation_count FROM dim_territory
    UNION ALL
    SELECT 'dim_territory' AS table_name, 'territory_name' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(territory_name) > 100) AS violation_count FROM dim_territory
    UNION ALL
    SELECT 'dim_territory' AS table_name, 'region' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(region) > 50) AS violation_count FROM dim_territory
    UNION ALL
    SELECT 'dim_territory' AS table_name, 'state' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(state) > 5) AS violation_count FROM dim_territory
    UNION ALL
    SELECT 'dim_territory' AS table_name, 'market_potential' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(market_potential) > 20) AS violation_count FROM dim_territory
    UNION ALL
    SELECT 'fact_sales' AS table_name, 'sale_id' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE sale_id IS NULL) AS violation_count FROM fact_sales
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, 'sale_id' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE sale_id IS NULL) AS violation_count FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, 'quantity_sold' AS column_name, 'overflow' AS problem,
           COUNT(*) FILTER (WHERE quantity_sold > 2147483647 OR quantity_sold < -2147483648) AS violation_count FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, 'revenue' AS column_name, 'overflow' AS problem,
           COUNT(*) FILTER (WHERE isnan(revenue) OR isinf(revenue) OR abs(round(revenue, 2)) >= 10000000000) AS violation_count FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, 'discount_percent' AS column_name, 'overflow' AS problem,
           COUNT(*) FILTER (WHERE isnan(discount_percent) OR isinf(discount_percent) OR abs(round(discount_percent, 2)) >= 1000) AS violation_count FROM fact_sales_batch
    UNION ALL
    SELECT 'fact_sales_batch' AS table_name, 'marketing_spend' AS column_name, 'overflow' AS problem,
           COUNT(*) FILTER (WHERE isnan(marketing_spend) OR isinf(marketing_spend) OR abs(round(marketing_spend, 2)) >= 100000000) AS violation_count FROM fact_sales_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'doctor_key' AS column_name, 'null_required' AS problem,
           COUNT(*) FILTER (WHERE doctor_key IS NULL) AS violation_count FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'doctor_name' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(doctor_name) > 100) AS violation_count FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'specialty' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(specialty) > 100) AS violation_count FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'hospital' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(hospital) > 100) AS violation_count FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'city' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(city) > 100) AS violation_count FROM dim_doctor_batch
    UNION ALL
    SELECT 'dim_doctor_batch' AS table_name, 'prescription_volume' AS column_name, 'too_long' AS problem,
           COUNT(*) FILTER (WHERE length(prescription_volume) > 20) AS violation_count FROM dim_doctor_batch
) WHERE violation_count > 0
