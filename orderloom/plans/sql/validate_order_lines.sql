-- with: validated
SELECT batch_seq, row_pos, order_external_id, line_fault AS fault FROM validated
