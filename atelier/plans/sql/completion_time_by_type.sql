-- Completion-day distribution per product category.
WITH done AS (
    SELECT p.product_type, date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f JOIN d_product p ON p.product_id = f.product_id
    WHERE f.order_created_date IS NOT NULL AND f.order_completion_date IS NOT NULL
)
SELECT product_type, CAST(count(*) AS BIGINT) AS n_completed,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       avg(days) AS avg_days
FROM done GROUP BY product_type
