-- Driving order rows that the source joins drop, per source, missing lookup and order id.
WITH lost AS (
    SELECT 'source2' AS source, 'craftsman_product' AS lost_on, o.order_id
    FROM craft_market_orders_customers o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m
                      WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
    UNION ALL
    SELECT 'source3', 'craftsman', o.order_id FROM craft_market_orders o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans c WHERE c.craftsman_id = o.craftsman_id)
    UNION ALL
    SELECT 'source3', 'customer', o.order_id FROM craft_market_orders o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_customers u WHERE u.customer_id = o.customer_id)
    UNION ALL
    SELECT 'external', 'customer', o.order_id FROM craft_products_orders o
    WHERE NOT EXISTS (SELECT 1 FROM external_customers u WHERE u.customer_id = o.customer_id)
)
SELECT source, lost_on, order_id, CAST(count(*) AS BIGINT) AS n_rows
FROM lost GROUP BY source, lost_on, order_id
