-- Source 3 orders with craftsman and customer attached.
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM craft_market_orders o
JOIN craft_market_craftsmans c ON o.craftsman_id = c.craftsman_id
JOIN craft_market_customers u ON o.customer_id = u.customer_id
