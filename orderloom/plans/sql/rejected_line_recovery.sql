-- with: validated
SELECT r.batch_seq, r.row_pos, r.order_external_id, r.line_no, r.status,
    fix.batch_seq AS fixed_batch,
    floor(date_diff('microsecond', r.sent_at, fix.sent_at) / 1000000)::BIGINT AS wait_seconds,
    earlier.batch_seq IS NOT NULL AS valid_before
FROM validated r
ASOF LEFT JOIN valid fix ON fix.order_external_id = r.order_external_id
    AND fix.line_no = r.line_no AND r.batch_seq < fix.batch_seq
ASOF LEFT JOIN valid earlier ON earlier.order_external_id = r.order_external_id
    AND earlier.line_no = r.line_no AND r.batch_seq > earlier.batch_seq
WHERE r.status = r.line_fault
