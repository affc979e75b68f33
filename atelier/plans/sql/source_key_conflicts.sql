-- Order ids held by the staged table in more than one version, with the columns that differ.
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
)
SELECT order_id, CAST(count(*) AS BIGINT) AS n_versions,
       list_filter([
           CASE WHEN count(DISTINCT order_created_date) + max(CASE WHEN order_created_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_created_date' END,
           CASE WHEN count(DISTINCT order_completion_date) + max(CASE WHEN order_completion_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_completion_date' END,
           CASE WHEN count(DISTINCT order_status) + max(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_status' END,
           CASE WHEN count(DISTINCT craftsman_id) + max(CASE WHEN craftsman_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'craftsman_id' END,
           CASE WHEN count(DISTINCT craftsman_name) + max(CASE WHEN craftsman_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'craftsman_name' END,
           CASE WHEN count(DISTINCT craftsman_address) + max(CASE WHEN craftsman_address IS NULL THEN 1 ELSE 0 END) > 1 THEN 'craftsman_address' END,
           CASE WHEN count(DISTINCT craftsman_birthday) + max(CASE WHEN craftsman_birthday IS NULL THEN 1 ELSE 0 END) > 1 THEN 'craftsman_birthday' END,
           CASE WHEN count(DISTINCT craftsman_email) + max(CASE WHEN craftsman_email IS NULL THEN 1 ELSE 0 END) > 1 THEN 'craftsman_email' END,
           CASE WHEN count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_id' END,
           CASE WHEN count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_name' END,
           CASE WHEN count(DISTINCT product_description) + max(CASE WHEN product_description IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_description' END,
           CASE WHEN count(DISTINCT product_type) + max(CASE WHEN product_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_type' END,
           CASE WHEN count(DISTINCT product_price) + max(CASE WHEN product_price IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_price' END,
           CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_name' END,
           CASE WHEN count(DISTINCT customer_address) + max(CASE WHEN customer_address IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_address' END,
           CASE WHEN count(DISTINCT customer_birthday) + max(CASE WHEN customer_birthday IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_birthday' END,
           CASE WHEN count(DISTINCT customer_email) + max(CASE WHEN customer_email IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_email' END
       ], lambda x: x IS NOT NULL) AS differing_columns
FROM staged
GROUP BY order_id
HAVING count(*) > 1
