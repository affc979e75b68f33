-- Customer records linked into persons by shared normalised e-mail, or name and birthday, transitively.
WITH RECURSIVE details AS (
    SELECT 'source1' AS source, customer_id, customer_name, customer_email, customer_birthday FROM craft_market_wide
    UNION ALL
    SELECT 'source2', customer_id, customer_name, customer_email, customer_birthday FROM craft_market_orders_customers
    UNION ALL
    SELECT 'source3', customer_id, customer_name, customer_email, customer_birthday FROM craft_market_customers
    UNION ALL
    SELECT 'external', customer_id, customer_name, customer_email, customer_birthday FROM external_customers
    UNION ALL
    SELECT 'warehouse', customer_id, customer_name, customer_email, customer_birthday FROM d_customer
),
records AS (SELECT DISTINCT source, customer_id FROM details WHERE customer_id IS NOT NULL),
keys AS (
    SELECT DISTINCT source, customer_id, 'e:' || lower(trim(nfc_normalize(customer_email))) AS k
    FROM details WHERE customer_id IS NOT NULL AND customer_email IS NOT NULL
    UNION
    SELECT DISTINCT source, customer_id,
           'n:' || lower(trim(nfc_normalize(customer_name))) || '|' || CAST(customer_birthday AS VARCHAR)
    FROM details WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND customer_birthday IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.source, a.customer_id, b.source AS source2, b.customer_id AS id2
    FROM keys a JOIN keys b ON a.k = b.k
),
reach(source, customer_id, source2, id2) AS (
    SELECT source, customer_id, source, customer_id FROM records
    UNION
    SELECT r.source, r.customer_id, n.source2, n.id2
    FROM reach r JOIN neighbours n ON n.source = r.source2 AND n.customer_id = r.id2
),
ranked AS (
    SELECT source, customer_id, source2, id2,
           row_number() OVER (PARTITION BY source, customer_id ORDER BY source2, id2) AS rn
    FROM reach
)
SELECT source, customer_id, source2 AS cluster_source, id2 AS cluster_customer_id
FROM ranked WHERE rn = 1
