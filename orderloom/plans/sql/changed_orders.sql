-- with: validated, order_lines, changes, writes
SELECT batch_seq, order_external_id, order_date, lines_written FROM writes
