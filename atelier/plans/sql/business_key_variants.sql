-- Customers stored under several exact spellings of one normalised name and email.
WITH normalised AS (
    SELECT customer_id, customer_name, customer_email,
           lower(trim(nfc_normalize(customer_name))) AS norm_name,
           lower(trim(customer_email)) AS norm_email
    FROM d_customer
)
SELECT norm_name, norm_email,
       CAST(count(DISTINCT (customer_name, customer_email)) AS BIGINT) AS n_variants,
       list(customer_id ORDER BY customer_id) AS ids
FROM normalised
GROUP BY norm_name, norm_email
HAVING count(DISTINCT (customer_name, customer_email)) >= 2
