-- with: validated, order_lines, changes
WITH last_values AS (
    SELECT * FROM applied
    QUALIFY row_number() OVER (PARTITION BY order_external_id, line_no ORDER BY batch_seq DESC) = 1
),
merged_lines AS (
    SELECT order_external_id, order_date, customer_code, line_value FROM last_values
    UNION ALL
    SELECT order_external_id, order_date, customer_code, line_value
    FROM order_lines ANTI JOIN last_values USING (order_line_id)
),
new_dates AS (
    SELECT order_external_id, arg_max(order_date, batch_seq) AS new_date FROM applied GROUP BY ALL
),
sides AS (
    SELECT customer_code, order_date, line_value AS old_value, 0 AS new_value FROM order_lines
    UNION ALL
    SELECT customer_code, coalesce(new_date, order_date), 0, line_value
    FROM merged_lines LEFT JOIN new_dates USING (order_external_id)
)
SELECT customer_code, date_trunc('month', order_date)::DATE AS order_month,
    sum(old_value)::BIGINT AS total_before, sum(new_value)::BIGINT AS total_after,
    total_after - total_before AS delta
FROM sides
GROUP BY 1, 2
HAVING delta <> 0
