-- Type-1 upsert of staged products into d_product by name and description.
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
members AS (SELECT DISTINCT product_name, product_description, product_type, product_price FROM staged),
singles AS (
    SELECT product_name, product_description, min(product_type) AS product_type, min(product_price) AS product_price, true AS m
    FROM members GROUP BY product_name, product_description HAVING count(*) = 1
),
updated AS (
    SELECT d.product_id, d.product_name, d.product_description, CASE WHEN s.m AND (d.product_type IS DISTINCT FROM s.product_type OR d.product_price IS DISTINCT FROM s.product_price) THEN s.product_type ELSE d.product_type END AS product_type, CASE WHEN s.m AND (d.product_type IS DISTINCT FROM s.product_type OR d.product_price IS DISTINCT FROM s.product_price) THEN s.product_price ELSE d.product_price END AS product_price,
           CASE WHEN s.m AND (d.product_type IS DISTINCT FROM s.product_type OR d.product_price IS DISTINCT FROM s.product_price) THEN TIMESTAMP '2027-01-10 03:00:00' ELSE d.load_dttm END AS load_dttm
    FROM d_product d
    LEFT JOIN singles s ON d.product_name IS NOT DISTINCT FROM s.product_name AND d.product_description IS NOT DISTINCT FROM s.product_description
),
inserted AS (
    SELECT (SELECT coalesce(max(product_id), 0) FROM d_product) + row_number() OVER (ORDER BY s.product_name ASC NULLS FIRST, s.product_description ASC NULLS FIRST) AS product_id, s.product_name, s.product_description, s.product_type, s.product_price, TIMESTAMP '2027-01-10 03:00:00' AS load_dttm
    FROM singles s
    WHERE NOT EXISTS (SELECT 1 FROM d_product d
                      WHERE d.product_name IS NOT DISTINCT FROM s.product_name AND d.product_description IS NOT DISTINCT FROM s.product_description)
),
result AS (
    SELECT * FROM updated
    UNION ALL
    SELECT * FROM inserted
)
SELECT * FROM result
