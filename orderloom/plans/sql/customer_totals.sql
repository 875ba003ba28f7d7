-- with: order_lines
SELECT customer_code, sum(line_value)::BIGINT AS total
FROM order_lines
WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2026-01-01'
GROUP BY customer_code
ORDER BY customer_code NULLS FIRST
