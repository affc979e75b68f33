-- Type-1 upsert of staged craftsmen into d_craftsman by name and email.
WITH staged AS (
    SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email
    FROM craft_market_wide
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email,
           m.product_id, m.product_name, m.product_description, m.product_type, m.product_price,
           o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM craft_market_orders_customers o
    JOIN craft_market_masters_products m ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    FROM craft_market_orders o
    JOIN craft_market_craftsmans c ON o.craftsman_id = c.craftsman_id
    JOIN craft_market_customers u ON o.customer_id = u.customer_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
    FROM craft_products_orders o
    JOIN external_customers u ON o.customer_id = u.customer_id
),
members AS (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM staged),
singles AS (
    SELECT craftsman_name, craftsman_email, min(craftsman_address) AS craftsman_address, min(craftsman_birthday) AS craftsman_birthday, true AS m
    FROM members GROUP BY craftsman_name, craftsman_email HAVING count(*) = 1
),
updated AS (
    SELECT d.craftsman_id, d.craftsman_name, CASE WHEN s.m AND (d.craftsman_address IS DISTINCT FROM s.craftsman_address OR d.craftsman_birthday IS DISTINCT FROM s.craftsman_birthday) THEN s.craftsman_address ELSE d.craftsman_address END AS craftsman_address, CASE WHEN s.m AND (d.craftsman_address IS DISTINCT FROM s.craftsman_address OR d.craftsman_birthday IS DISTINCT FROM s.craftsman_birthday) THEN s.craftsman_birthday ELSE d.craftsman_birthday END AS craftsman_birthday, d.craftsman_email,
           CASE WHEN s.m AND (d.craftsman_address IS DISTINCT FROM s.craftsman_address OR d.craftsman_birthday IS DISTINCT FROM s.craftsman_birthday) THEN TIMESTAMP '2027-01-10 03:00:00' ELSE d.load_dttm END AS load_dttm
    FROM d_craftsman d
    LEFT JOIN singles s ON d.craftsman_name IS NOT DISTINCT FROM s.craftsman_name AND d.craftsman_email IS NOT DISTINCT FROM s.craftsman_email
),
inserted AS (
    SELECT (SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman) + row_number() OVER (ORDER BY s.craftsman_name ASC NULLS FIRST, s.craftsman_email ASC NULLS FIRST) AS craftsman_id, s.craftsman_name, s.craftsman_address, s.craftsman_birthday, s.craftsman_email, TIMESTAMP '2027-01-10 03:00:00' AS load_dttm
    FROM singles s
    WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d
                      WHERE d.craftsman_name IS NOT DISTINCT FROM s.craftsman_name AND d.craftsman_email IS NOT DISTINCT FROM s.craftsman_email)
),
result AS (
    SELECT * FROM updated
    UNION ALL
    SELECT * FROM inserted
)
SELECT * FROM result
