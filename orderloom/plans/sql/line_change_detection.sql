-- with: validated, order_lines, changes
SELECT batch_seq, row_pos, order_external_id, line_no, change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(
        ',',
        if(was.c IS DISTINCT FROM now.c, 'customer_code', NULL),
        if(was.s IS DISTINCT FROM now.s, 'sku', NULL),
        if(was.q IS DISTINCT FROM now.q, 'quantity', NULL),
        if(was.p IS DISTINCT FROM now.p, 'unit_price_cents', NULL),
        if(was.y IS DISTINCT FROM now.y, 'currency', NULL)
    ) END AS changed_fields,
    line_value - coalesce(was.q::BIGINT * was.p, 0) AS value_delta
FROM changes
