-- with: validated, revisions
SELECT order_external_id, line_no, from_batch AS batch_seq,
    lag(from_batch) OVER life AS undone_batch,
    sent_at < lag(sent_at) OVER life AS stale,
    line_value - lag(line_value) OVER life AS value_delta
FROM revisions
WINDOW life AS (PARTITION BY order_external_id, line_no ORDER BY revision)
QUALIFY content IS NOT DISTINCT FROM lag(content, 2) OVER life
