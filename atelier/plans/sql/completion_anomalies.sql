-- Fact orders whose completion date contradicts their status or creation date.
SELECT order_id, anomaly, order_status, days FROM (
    SELECT order_id, 'done_without_completion' AS anomaly, order_status,
           date_diff('day', order_created_date, order_completion_date) AS days
    FROM f_order WHERE order_status = 'done' AND order_completion_date IS NULL
    UNION ALL
    SELECT order_id, 'completion_not_done', order_status, date_diff('day', order_created_date, order_completion_date)
    FROM f_order WHERE order_completion_date IS NOT NULL AND (order_status IS NULL OR order_status <> 'done')
    UNION ALL
    SELECT order_id, 'completion_before_creation', order_status, date_diff('day', order_created_date, order_completion_date)
    FROM f_order WHERE order_completion_date < order_created_date
)
