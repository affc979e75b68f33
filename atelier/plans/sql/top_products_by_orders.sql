-- The hundred most ordered products over all time.
WITH counts AS (
    SELECT product_id, CAST(count(*) AS BIGINT) AS n_orders FROM f_order
    WHERE product_id IN (SELECT product_id FROM d_product)
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_orders DESC, product_id ASC) AS rn FROM counts
)
SELECT CAST(r.rn AS BIGINT) AS rank, r.product_id, p.product_name, p.product_type, r.n_orders
FROM ranked r JOIN d_product p ON p.product_id = r.product_id
WHERE r.rn <= 100
