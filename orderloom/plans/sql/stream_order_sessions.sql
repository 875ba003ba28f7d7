-- with: validated
WITH gaps AS (
    SELECT *,
        sent_at > lag(sent_at) OVER (PARTITION BY order_external_id ORDER BY sent_at)
            + INTERVAL 48 HOUR AS opens
    FROM submitted
    WHERE has_id
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY order_external_id ORDER BY sent_at) AS burst
    FROM gaps
)
SELECT order_external_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    count(*) AS row_count, max(batch_seq) AS last_batch
FROM numbered
GROUP BY order_external_id, burst
