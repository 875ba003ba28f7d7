-- with: order_lines
WITH months AS (
    SELECT customer_code, date_trunc('month', order_date)::DATE AS order_month,
        count(DISTINCT order_id) AS order_count, sum(line_value)::BIGINT AS total
    FROM order_lines
    GROUP BY ALL
)
SELECT m.*, coalesce(p.total, 0) AS previous_total,
    sum(m.total) OVER (PARTITION BY m.customer_code ORDER BY m.order_month)::BIGINT AS running_total
FROM months m
LEFT JOIN months p
    ON p.customer_code IS NOT DISTINCT FROM m.customer_code
    AND p.order_month = m.order_month - INTERVAL 1 MONTH
