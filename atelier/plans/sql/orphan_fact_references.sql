-- Fact rows whose references are NULL or unknown, per reference.
SELECT 'customer' AS reference,
       CAST(count(*) FILTER (WHERE f.customer_id IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM d_customer WHERE customer_id IS NOT NULL)) AS BIGINT) AS n_unknown,
       CAST(count(DISTINCT f.customer_id) FILTER (WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM d_customer WHERE customer_id IS NOT NULL)) AS BIGINT) AS n_unknown_ids
FROM f_order f
UNION ALL
SELECT 'product' AS reference,
       CAST(count(*) FILTER (WHERE f.product_id IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM d_product WHERE product_id IS NOT NULL)) AS BIGINT) AS n_unknown,
       CAST(count(DISTINCT f.product_id) FILTER (WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM d_product WHERE product_id IS NOT NULL)) AS BIGINT) AS n_unknown_ids
FROM f_order f
UNION ALL
SELECT 'craftsman' AS reference,
       CAST(count(*) FILTER (WHERE f.craftsman_id IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE f.craftsman_id IS NOT NULL AND f.craftsman_id NOT IN (SELECT craftsman_id FROM d_craftsman WHERE craftsman_id IS NOT NULL)) AS BIGINT) AS n_unknown,
       CAST(count(DISTINCT f.craftsman_id) FILTER (WHERE f.craftsman_id IS NOT NULL AND f.craftsman_id NOT IN (SELECT craftsman_id FROM d_craftsman WHERE craftsman_id IS NOT NULL)) AS BIGINT) AS n_unknown_ids
FROM f_order f
