-- Reps per performance band among the 20 highest-revenue reps.
WITH rp AS (
WITH rep_metrics AS (
    SELECT r.rep_key, r.rep_name, r.region, r.team, r.performance_tier, r.experience_years,
           COUNT(DISTINCT f.sale_id) AS total_transactions,
           COUNT(DISTINCT f.doctor_key) AS unique_doctors_covered,
           SUM(f.revenue) AS total_revenue,
           CAST(SUM(f.revenue) AS DOUBLE) / COUNT(f.revenue) AS avg_transaction_value,
           SUM(f.quantity_sold) AS total_units_sold,
           SUM(f.marketing_spend) AS total_marketing_spend,
           CAST(SUM(f.revenue) AS DOUBLE) / NULLIF(CAST(SUM(f.marketing_spend) AS DOUBLE), 0) AS marketing_roi
    FROM fact_sales f JOIN dim_sales_rep r ON f.rep_key = r.rep_key
    GROUP BY r.rep_key, r.rep_name, r.region, r.team, r.performance_tier, r.experience_years
),
cuts AS (
    SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.75) AS p75,
           quantile_cont(CAST(total_revenue AS DOUBLE), 0.25) AS p25
    FROM rep_metrics
)
SELECT m.*,
       RANK() OVER (ORDER BY m.total_revenue DESC NULLS FIRST) AS revenue_rank,
       RANK() OVER (ORDER BY m.marketing_roi DESC NULLS FIRST) AS roi_rank,
       CASE WHEN CAST(m.total_revenue AS DOUBLE) >= c.p75 THEN 'Top Performer'
            WHEN CAST(m.total_revenue AS DOUBLE) >= c.p25 THEN 'Average Performer'
            ELSE 'Underperformer' END AS performance_category
FROM rep_metrics m CROSS JOIN cuts c
),
top AS (SELECT * FROM rp ORDER BY total_revenue DESC NULLS FIRST, rep_key LIMIT 20)
SELECT performance_category, COUNT(*) AS rep_count FROM top GROUP BY performance_category
