-- with: validated
SELECT batch_seq, row_pos, order_external_id, header_fault AS fault FROM validated
