-- Spend per customer and month at the price of the order's day, and at current prices.
SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(h.product_price) AS DECIMAL(28,2)) AS sum_paid,
       CAST(sum(p.product_price) AS DECIMAL(28,2)) AS sum_paid_current_price
FROM f_order f
JOIN d_product_price h ON h.product_id = f.product_id AND f.order_created_date >= h.valid_from
                      AND (h.valid_to IS NULL OR f.order_created_date < h.valid_to)
LEFT JOIN d_product p ON p.product_id = f.product_id
GROUP BY f.customer_id, strftime(f.order_created_date, '%Y-%m')
