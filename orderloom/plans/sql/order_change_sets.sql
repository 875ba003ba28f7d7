-- with: validated, order_lines, changes, writes
SELECT batch_seq, order_external_id, order_date, version_number, new_order, written_lines
FROM writes
