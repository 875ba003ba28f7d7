-- with: order_lines
WITH in_range AS (
    SELECT * FROM order_lines WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2026-01-01'
),
once AS (
    SELECT customer_code, sum(line_value)::BIGINT AS true_total FROM in_range GROUP BY ALL
),
per_version AS (
    SELECT customer_code, sum(line_value)::BIGINT AS total
    FROM in_range JOIN stored_versions USING (order_id)
    GROUP BY ALL
)
SELECT v.customer_code, total, true_total, total - true_total AS overstated
FROM per_version v JOIN once o ON v.customer_code IS NOT DISTINCT FROM o.customer_code
ORDER BY v.customer_code NULLS FIRST
