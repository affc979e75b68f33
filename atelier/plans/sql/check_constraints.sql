-- NULLs and repeated values in the first column of every table.
SELECT 'craft_market_wide' AS table_name, 'order_id' AS column_name,
       CAST((SELECT count(*) FROM craft_market_wide WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT order_id FROM craft_market_wide WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_market_wide WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'craft_market_masters_products' AS table_name, 'craftsman_id' AS column_name,
       CAST((SELECT count(*) FROM craft_market_masters_products WHERE craftsman_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT craftsman_id FROM craft_market_masters_products WHERE craftsman_id IS NOT NULL GROUP BY craftsman_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_market_masters_products WHERE craftsman_id IS NOT NULL GROUP BY craftsman_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'craft_market_orders_customers' AS table_name, 'order_id' AS column_name,
       CAST((SELECT count(*) FROM craft_market_orders_customers WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT order_id FROM craft_market_orders_customers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_market_orders_customers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'craft_market_orders' AS table_name, 'order_id' AS column_name,
       CAST((SELECT count(*) FROM craft_market_orders WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT order_id FROM craft_market_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_market_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'craft_market_craftsmans' AS table_name, 'craftsman_id' AS column_name,
       CAST((SELECT count(*) FROM craft_market_craftsmans WHERE craftsman_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT craftsman_id FROM craft_market_craftsmans WHERE craftsman_id IS NOT NULL GROUP BY craftsman_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_market_craftsmans WHERE craftsman_id IS NOT NULL GROUP BY craftsman_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'craft_market_customers' AS table_name, 'customer_id' AS column_name,
       CAST((SELECT count(*) FROM craft_market_customers WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM craft_market_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_market_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'craft_products_orders' AS table_name, 'order_id' AS column_name,
       CAST((SELECT count(*) FROM craft_products_orders WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT order_id FROM craft_products_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM craft_products_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'external_customers' AS table_name, 'customer_id' AS column_name,
       CAST((SELECT count(*) FROM external_customers WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM external_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM external_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'f_order' AS table_name, 'order_id' AS column_name,
       CAST((SELECT count(*) FROM f_order WHERE order_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT order_id FROM f_order WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM f_order WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'd_customer' AS table_name, 'customer_id' AS column_name,
       CAST((SELECT count(*) FROM d_customer WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM d_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'd_product' AS table_name, 'product_id' AS column_name,
       CAST((SELECT count(*) FROM d_product WHERE product_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT product_id FROM d_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
UNION ALL
SELECT 'd_craftsman' AS table_name, 'craftsman_id' AS column_name,
       CAST((SELECT count(*) FROM d_craftsman WHERE craftsman_id IS NULL) AS BIGINT) AS null_count,
       CAST((SELECT count(*) FROM (SELECT craftsman_id FROM d_craftsman WHERE craftsman_id IS NOT NULL GROUP BY craftsman_id HAVING count(*) > 1)) AS BIGINT) AS duplicated_values,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_craftsman WHERE craftsman_id IS NOT NULL GROUP BY craftsman_id HAVING count(*) > 1)) AS BIGINT) AS rows_in_duplicates
