-- with: validated, order_lines, changes, writes
SELECT batch_seq, order_external_id, version_number, new_order FROM writes
