-- with: validated, revisions
SELECT order_external_id, line_no, revision, from_batch,
    lead(from_batch) OVER (PARTITION BY order_external_id, line_no ORDER BY revision) AS to_batch,
    submissions, content.*
FROM revisions
