-- Every craftsman of each customer ranked by all-time order count.
WITH craftsman_counts AS (
    SELECT customer_id, craftsman_id, count(*) AS q_craftsman
    FROM f_order
    WHERE customer_id IN (SELECT customer_id FROM d_customer)
      AND craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
    GROUP BY customer_id, craftsman_id
)
SELECT customer_id,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY q_craftsman DESC) AS BIGINT) AS top_craftsman,
       craftsman_id, CAST(q_craftsman AS BIGINT) AS q_craftsman
FROM craftsman_counts
