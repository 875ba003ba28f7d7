-- with: validated, order_lines
WITH last_batches AS (
    SELECT order_external_id, max(batch_seq) AS batch_seq FROM valid GROUP BY ALL
),
sightings AS (
    SELECT order_external_id, line_no, batch_seq AS last_seen_batch, customer_code, line_value
    FROM valid
    UNION ALL
    SELECT order_external_id, line_no, NULL, customer_code, line_value FROM matchable
)
SELECT order_external_id, line_no, batch_seq AS last_batch, last_seen_batch, customer_code,
    line_value
FROM sightings
JOIN last_batches USING (order_external_id)
ANTI JOIN validated USING (order_external_id, line_no, batch_seq)
QUALIFY row_number() OVER (
    PARTITION BY order_external_id, line_no ORDER BY last_seen_batch DESC NULLS LAST
) = 1
