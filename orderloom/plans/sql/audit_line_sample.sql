-- with: order_lines
WITH laid_out AS (
    SELECT order_line_id, order_id, line_value,
        sum(line_value) OVER (ORDER BY order_line_id)::BIGINT AS running_total
    FROM valued_lines
    WHERE line_value > 0
),
points AS (
    SELECT unnest(generate_series(5000000, max(running_total), 10000000)) AS point FROM laid_out
)
SELECT order_line_id, order_id, line_value, running_total, count(*) AS hits
FROM points ASOF JOIN laid_out ON point <= running_total
GROUP BY ALL
