-- Rows read, conformed, lost and kept per source, and in total.
WITH s1 AS (SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email
    FROM craft_market_wide),
s2 AS (SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
           m.product_id, m.product_name, m.product_description, m.product_type, m.product_price,
           o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM craft_market_orders_customers o
    JOIN craft_market_masters_products m ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id),
s3 AS (SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    FROM craft_market_orders o
    JOIN craft_market_craftsmans c ON o.craftsman_id = c.craftsman_id
    JOIN craft_market_customers u ON o.customer_id = u.customer_id),
ex AS (SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    FROM craft_products_orders o
    JOIN external_customers u ON o.customer_id = u.customer_id),
per_source AS (
    SELECT 'source1' AS source,
           (SELECT count(*) FROM craft_market_wide) AS rows_read,
           (SELECT count(*) FROM s1) AS rows_conformed,
           0 AS rows_lost,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM s1)) AS distinct_conformed
    UNION ALL
    SELECT 'source2',
           (SELECT count(*) FROM craft_market_orders_customers),
           (SELECT count(*) FROM s2),
           (SELECT count(*) FROM craft_market_orders_customers o
            WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m
                              WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM s2))
    UNION ALL
    SELECT 'source3',
           (SELECT count(*) FROM craft_market_orders),
           (SELECT count(*) FROM s3),
           (SELECT count(*) FROM craft_market_orders o
            WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans c WHERE c.craftsman_id = o.craftsman_id)
               OR NOT EXISTS (SELECT 1 FROM craft_market_customers u WHERE u.customer_id = o.customer_id)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM s3))
    UNION ALL
    SELECT 'external',
           (SELECT count(*) FROM craft_products_orders),
           (SELECT count(*) FROM ex),
           (SELECT count(*) FROM craft_products_orders o
            WHERE NOT EXISTS (SELECT 1 FROM external_customers u WHERE u.customer_id = o.customer_id)),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ex))
)
SELECT source, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_conformed AS BIGINT) AS rows_conformed,
       CAST(rows_lost AS BIGINT) AS rows_lost, CAST(distinct_conformed AS BIGINT) AS distinct_conformed
FROM per_source
UNION ALL
SELECT 'all', CAST(sum(rows_read) AS BIGINT), CAST(sum(rows_conformed) AS BIGINT), CAST(sum(rows_lost) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM s1 UNION SELECT * FROM s2 UNION SELECT * FROM s3 UNION SELECT * FROM ex))
FROM per_source
