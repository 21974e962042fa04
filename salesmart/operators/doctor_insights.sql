-- Activity and recency of every doctor; as_of pinned to 2025-01-01.
WITH per_doctor AS (
    SELECT f.doctor_key,
           COUNT(DISTINCT f.sale_id) AS prescription_count,
           COUNT(DISTINCT f.product_key) AS unique_products_prescribed,
           SUM(f.revenue) AS total_prescription_value,
           CAST(SUM(f.quantity_sold) AS DOUBLE) / NULLIF(COUNT(f.quantity_sold), 0) AS avg_quantity_per_prescription,
           COUNT(DISTINCT f.rep_key) AS reps_interacted_with,
           MAX(d.date) AS last_prescription_date
    FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.doctor_key IS NOT NULL
    GROUP BY f.doctor_key
)
SELECT doc.doctor_key, doc.doctor_name, doc.specialty, doc.prescription_volume,
       COALESCE(p.prescription_count, 0) AS prescription_count,
       COALESCE(p.unique_products_prescribed, 0) AS unique_products_prescribed,
       p.total_prescription_value,
       p.avg_quantity_per_prescription,
       COALESCE(p.reps_interacted_with, 0) AS reps_interacted_with,
       p.last_prescription_date,
       CAST(DATE '2025-01-01' - p.last_prescription_date AS INTEGER) AS days_since_last_prescription
FROM dim_doctor doc LEFT JOIN per_doctor p ON doc.doctor_key = p.doctor_key
