-- with: validated
SELECT batch_seq, row_pos, order_external_id, submitted_date, order_date FROM validated
