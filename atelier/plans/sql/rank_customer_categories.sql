-- Every product category of each customer ranked by all-time report-order count.
WITH orders AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_created_date, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
),
category_counts AS (
    SELECT customer_id, product_type, count(product_type) AS q_products
    FROM orders GROUP BY customer_id, product_type
)
SELECT customer_id,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY q_products DESC) AS BIGINT) AS top_product,
       product_type, CAST(q_products AS BIGINT) AS q_products
FROM category_counts
