-- Orders, spend and median completion days per product category and creation month.
WITH orders AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_created_date, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
)
SELECT product_type, strftime(order_created_date, '%Y-%m') AS report_period,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(product_price) AS DECIMAL(28,2)) AS sum_paid,
       quantile_cont(days, 0.5) AS median_days
FROM orders GROUP BY product_type, strftime(order_created_date, '%Y-%m')
