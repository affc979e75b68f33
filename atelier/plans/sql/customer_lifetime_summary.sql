-- All-time measures and active span per customer over report orders.
WITH orders AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_created_date, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
)
SELECT customer_id,
       CAST(sum(product_price) AS DECIMAL(28,2)) AS sum_paid,
       CAST(CAST(sum(product_price) AS DECIMAL(28,2)) * 0.1 AS DECIMAL(30,3)) AS sum_got,
       CAST(count(*) AS BIGINT) AS q_orders,
       quantile_cont(days, 0.5) AS median_days_complete_order,
       min(order_created_date) AS first_order_date,
       max(order_created_date) AS last_order_date,
       CAST(count(DISTINCT strftime(order_created_date, '%Y-%m')) AS BIGINT) AS active_months
FROM orders GROUP BY customer_id
