-- with: order_lines
WITH totals AS (
    SELECT customer_code, sum(line_value) AS amount
    FROM valued_lines
    WHERE customer_code IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
)
SELECT customer_code, row_number() OVER ranking AS customer_rank, amount::BIGINT AS total,
    sum(amount) OVER ranking::BIGINT AS running_total,
    CASE
        WHEN 100 * (running_total - amount) < 80 * sum(amount) OVER () THEN 'A'
        WHEN 100 * (running_total - amount) < 95 * sum(amount) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM totals
WINDOW ranking AS (ORDER BY amount DESC, customer_code)
