-- The ten craftsmen with the highest spend in each creation month.
WITH sales AS (
    SELECT strftime(f.order_created_date, '%Y-%m') AS report_period, f.craftsman_id,
           CAST(sum(p.product_price) AS DECIMAL(28,2)) AS sum_paid, CAST(count(*) AS BIGINT) AS n_orders
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_period ORDER BY sum_paid DESC NULLS LAST, craftsman_id ASC) AS rn
    FROM sales
)
SELECT report_period, CAST(rn AS BIGINT) AS rank, craftsman_id, sum_paid, n_orders
FROM ranked WHERE rn <= 10
