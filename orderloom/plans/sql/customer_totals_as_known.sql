-- with: validated
WITH cutoffs AS (
    SELECT DISTINCT (date_trunc('month', sent_at) + INTERVAL 1 MONTH)::DATE AS cutoff
    FROM payload_rows
),
known AS (
    SELECT * FROM valid JOIN cutoffs ON sent_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, order_external_id, line_no ORDER BY batch_seq DESC
    ) = 1
)
SELECT cutoff, customer_code, count(*) AS line_count, sum(line_value)::BIGINT AS total
FROM known
GROUP BY ALL
