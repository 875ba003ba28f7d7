-- with: order_lines, settled
SELECT order_id, order_external_id, location, last_activity, line_count, version_rows, total
FROM placed
