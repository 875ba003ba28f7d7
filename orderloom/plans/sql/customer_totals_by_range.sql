-- with: order_lines
SELECT report_id, customer_code, count(*) AS line_count, sum(line_value)::BIGINT AS total
FROM order_lines
JOIN report_ranges ON order_date::TIMESTAMP BETWEEN start_at AND coalesce(end_at, requested_at)
GROUP BY ALL
