-- The report measures of each single report order (known customer and product).
WITH orders AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_created_date, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
)
SELECT o.order_id, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       CAST(o.product_price AS DECIMAL(28,2)) AS sum_paid,
       CAST(CAST(o.product_price AS DECIMAL(28,2)) * 0.1 AS DECIMAL(30,3)) AS sum_got,
       CAST(1 AS BIGINT) AS q_orders,
       CAST(o.product_price AS DOUBLE) AS av_sum_per_order,
       CAST(o.days AS DOUBLE) AS median_days_complete_order,
       CAST(1 AS BIGINT) AS count_order_created,
       CAST(CASE WHEN o.order_status = 'in progress' THEN 1 ELSE 0 END AS BIGINT) AS count_order_in_progress,
       CAST(CASE WHEN o.order_status = 'delivery' THEN 1 ELSE 0 END AS BIGINT) AS count_order_delivery,
       CAST(CASE WHEN o.order_status = 'done' THEN 1 ELSE 0 END AS BIGINT) AS count_order_done,
       CAST(CASE WHEN o.order_status <> 'done' THEN 1 ELSE 0 END AS BIGINT) AS count_order_not_done,
       strftime(o.order_created_date, '%Y-%m') AS report_period,
       c.load_dttm AS customers_load_dttm
FROM orders o
JOIN d_customer c ON c.customer_id = o.customer_id
