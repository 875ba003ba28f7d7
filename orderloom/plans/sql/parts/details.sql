details AS (
    SELECT order_id, order_external_id, order_date, created_date AS order_created_date,
        modified_date AS order_modified_date, order_line_id, customer_code, line_no, sku, quantity,
        unit_price_cents, currency, create_date AS order_line_create_date,
        update_date AS order_line_update_date, order_version_id, version_number, version_date
    FROM stored_orders JOIN stored_lines USING (order_id) JOIN stored_versions USING (order_id)
)
