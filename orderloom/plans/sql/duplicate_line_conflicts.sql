-- with: validated
SELECT batch_seq, l.row_pos, order_external_id, line_no, w.row_pos AS winner_row_pos,
    w.status AS winner_status, w.submitted_line_no IS NULL AS winner_filled,
    (l.customer_code, l.sku, l.qty, l.unit_price_cents, l.currency) IS NOT DISTINCT FROM
        (w.customer_code, w.sku, w.qty, w.unit_price_cents, w.currency) AS same_values
FROM validated l JOIN validated w USING (batch_seq, order_external_id, line_no)
WHERE l.status = 'duplicate_line_no' AND w.status <> 'duplicate_line_no'
