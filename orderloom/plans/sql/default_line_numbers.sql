-- with: validated
SELECT batch_seq, row_pos, order_external_id, submitted_line_no, line_no FROM validated
