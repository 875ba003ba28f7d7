-- with: validated
SELECT batch_seq, row_pos, order_external_id, line_no, is_duplicate FROM validated
