-- Creation months with fact rows loaded after the watermark.
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       CAST(count(*) FILTER (WHERE load_dttm > TIMESTAMP '2026-12-20 12:00:00') AS BIGINT) AS n_loaded_after,
       CAST(count(*) AS BIGINT) AS n_orders
FROM f_order
GROUP BY strftime(order_created_date, '%Y-%m')
HAVING count(*) FILTER (WHERE load_dttm > TIMESTAMP '2026-12-20 12:00:00') > 0
