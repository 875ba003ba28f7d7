-- with: validated
SELECT batch_seq, order_external_id, count(*) AS row_count,
    count(*) - count(order_date) AS undated_rows, count(DISTINCT order_date) AS distinct_dates,
    arg_min(order_date, row_pos) FILTER (order_date IS NOT NULL) AS resolved_date,
    min(order_date) AS earliest_date, max(order_date) AS latest_date
FROM submitted
WHERE has_id
GROUP BY ALL
HAVING undated_rows > 0 OR distinct_dates > 1
