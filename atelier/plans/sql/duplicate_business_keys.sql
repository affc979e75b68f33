-- Business keys held by two or more dimension rows.
SELECT 'customer' AS dimension, customer_name AS key_name, customer_email AS key_detail,
       list(customer_id ORDER BY customer_id) AS ids, CAST(count(*) AS BIGINT) AS n_rows
FROM d_customer GROUP BY customer_name, customer_email HAVING count(*) >= 2
UNION ALL
SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_detail,
       list(craftsman_id ORDER BY craftsman_id) AS ids, CAST(count(*) AS BIGINT) AS n_rows
FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'product' AS dimension, product_name AS key_name, product_description AS key_detail,
       list(product_id ORDER BY product_id) AS ids, CAST(count(*) AS BIGINT) AS n_rows
FROM d_product GROUP BY product_name, product_description HAVING count(*) >= 2
