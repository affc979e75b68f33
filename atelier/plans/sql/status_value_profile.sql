-- Rows per exact order status value in each order table.
SELECT 'f_order' AS table_name, order_status, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS canonical
FROM f_order GROUP BY order_status
UNION ALL
SELECT 'craft_market_wide' AS table_name, order_status, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS canonical
FROM craft_market_wide GROUP BY order_status
UNION ALL
SELECT 'craft_market_orders_customers' AS table_name, order_status, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS canonical
FROM craft_market_orders_customers GROUP BY order_status
UNION ALL
SELECT 'craft_market_orders' AS table_name, order_status, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS canonical
FROM craft_market_orders GROUP BY order_status
UNION ALL
SELECT 'craft_products_orders' AS table_name, order_status, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(order_status IN ('created', 'in progress', 'delivery', 'done'), false) AS canonical
FROM craft_products_orders GROUP BY order_status
