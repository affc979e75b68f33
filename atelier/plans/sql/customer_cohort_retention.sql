-- Customers per first-order month and how many order in each later month.
WITH orders AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_created_date, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
),
months AS (SELECT DISTINCT customer_id, date_trunc('month', order_created_date) AS month FROM orders),
firsts AS (SELECT customer_id, min(month) AS first_month FROM months GROUP BY customer_id),
active AS (
    SELECT f.first_month, date_diff('month', f.first_month, m.month) AS months_since, count(*) AS n_customers
    FROM months m JOIN firsts f USING (customer_id) GROUP BY 1, 2
),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month)
SELECT strftime(a.first_month, '%Y-%m') AS cohort, CAST(a.months_since AS BIGINT) AS months_since,
       CAST(a.n_customers AS BIGINT) AS n_customers, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM active a JOIN sizes s USING (first_month)
