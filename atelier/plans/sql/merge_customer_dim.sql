-- Type-1 upsert of staged customers into d_customer by name and email.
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
members AS (SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM staged),
singles AS (
    SELECT customer_name, customer_email, min(customer_address) AS customer_address, min(customer_birthday) AS customer_birthday, true AS m
    FROM members GROUP BY customer_name, customer_email HAVING count(*) = 1
),
updated AS (
    SELECT d.customer_id, d.customer_name, CASE WHEN s.m AND (d.customer_address IS DISTINCT FROM s.customer_address OR d.customer_birthday IS DISTINCT FROM s.customer_birthday) THEN s.customer_address ELSE d.customer_address END AS customer_address, CASE WHEN s.m AND (d.customer_address IS DISTINCT FROM s.customer_address OR d.customer_birthday IS DISTINCT FROM s.customer_birthday) THEN s.customer_birthday ELSE d.customer_birthday END AS customer_birthday, d.customer_email,
           CASE WHEN s.m AND (d.customer_address IS DISTINCT FROM s.customer_address OR d.customer_birthday IS DISTINCT FROM s.customer_birthday) THEN TIMESTAMP '2027-01-10 03:00:00' ELSE d.load_dttm END AS load_dttm
    FROM d_customer d
    LEFT JOIN singles s ON d.customer_name IS NOT DISTINCT FROM s.customer_name AND d.customer_email IS NOT DISTINCT FROM s.customer_email
),
inserted AS (
    SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer) + row_number() OVER (ORDER BY s.customer_name ASC NULLS FIRST, s.customer_email ASC NULLS FIRST) AS customer_id, s.customer_name, s.customer_address, s.customer_birthday, s.customer_email, TIMESTAMP '2027-01-10 03:00:00' AS load_dttm
    FROM singles s
    WHERE NOT EXISTS (SELECT 1 FROM d_customer d
                      WHERE d.customer_name IS NOT DISTINCT FROM s.customer_name AND d.customer_email IS NOT DISTINCT FROM s.customer_email)
),
result AS (
    SELECT * FROM updated
    UNION ALL
    SELECT * FROM inserted
)
SELECT * FROM result
