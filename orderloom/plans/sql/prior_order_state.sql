-- with: validated
SELECT order_line_id, order_id, order_external_id, order_date,
    (SELECT max(version_number) FROM stored_versions v WHERE v.order_id = o.order_id)
        AS version_number,
    line_no, customer_code, sku, quantity, unit_price_cents, currency
FROM stored_orders o JOIN stored_lines USING (order_id)
WHERE order_external_id IN (SELECT order_external_id FROM submitted WHERE has_id)
