-- Buying customers per month split into first-time and returning.
WITH orders AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_created_date, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
),
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_created_date) AS month FROM orders),
firsts AS (SELECT customer_id, min(month) AS first_month FROM months GROUP BY customer_id)
SELECT strftime(m.month, '%Y-%m') AS report_period,
       CAST(count(*) FILTER (WHERE m.month = f.first_month) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE m.month > f.first_month) AS BIGINT) AS n_returning
FROM months m JOIN firsts f USING (customer_id)
GROUP BY m.month
