-- with: validated
SELECT batch_seq, row_pos, order_external_id, order_date, line_no, status FROM validated
