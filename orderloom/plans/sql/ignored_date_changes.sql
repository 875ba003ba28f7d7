-- with: validated, order_lines, changes
WITH submissions AS (
    SELECT batch_seq, order_external_id, order_date, bool_and(change_type = 'unchanged') AS idle
    FROM changes
    GROUP BY ALL
)
SELECT s.batch_seq, s.order_external_id, s.order_date AS submitted_date,
    coalesce(w.order_date, o.order_date) AS kept_date,
    (submitted_date - kept_date)::INT AS days_moved
FROM submissions s
ASOF LEFT JOIN (SELECT * FROM submissions WHERE NOT idle) w
    ON w.order_external_id = s.order_external_id AND s.batch_seq > w.batch_seq
LEFT JOIN stored_orders o ON o.order_external_id = s.order_external_id
WHERE s.idle AND submitted_date <> kept_date
