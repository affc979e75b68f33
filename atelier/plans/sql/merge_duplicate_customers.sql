-- The order fact after customers with equal normalised name and e-mail are merged into the smallest id.
WITH person AS (
    SELECT customer_id, min(customer_id) OVER (
        PARTITION BY lower(trim(nfc_normalize(customer_name))), lower(trim(nfc_normalize(customer_email)))) AS kept_id
    FROM d_customer
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
)
SELECT f.order_id, f.product_id, f.craftsman_id, coalesce(p.kept_id, f.customer_id) AS customer_id,
       f.order_created_date, f.order_completion_date, f.order_status,
       CASE WHEN p.kept_id IS NULL THEN f.load_dttm ELSE TIMESTAMP '2027-01-10 03:00:00' END AS load_dttm
FROM f_order f LEFT JOIN person p ON p.customer_id = f.customer_id AND p.kept_id <> p.customer_id
