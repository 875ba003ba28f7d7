-- with: validated
WITH latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_external_id, line_no ORDER BY batch_seq DESC) = 1
)
SELECT customer_code, count(*) AS line_count, sum(line_value)::BIGINT AS total
FROM latest
GROUP BY customer_code
