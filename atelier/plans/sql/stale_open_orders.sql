-- Open orders created at least sixty days before the last load date.
SELECT order_id, customer_id, order_status,
       CAST(date_diff('day', order_created_date, DATE '2027-01-05') AS BIGINT) AS age_days
FROM f_order
WHERE order_status IN ('created', 'in progress', 'delivery')
  AND date_diff('day', order_created_date, DATE '2027-01-05') >= 60
