WITH verdicts AS (
    SELECT 'stored_orders' AS table_name, order_id AS row_id, [
        if(length(order_external_id) > 250, 'id_too_long', NULL),
        if(order_id NOT IN (SELECT order_id FROM stored_lines), 'no_lines', NULL),
        if(order_id NOT IN (SELECT order_id FROM stored_versions), 'no_version', NULL)
    ] AS rules
    FROM stored_orders
    UNION ALL
    SELECT 'stored_lines', order_line_id, [
        if(length(sku) > 64, 'sku_too_long', NULL),
        if(length(currency) > 3, 'currency_too_long', NULL),
        if(order_id NOT IN (SELECT order_id FROM stored_orders), 'orphan', NULL),
        if(count(*) OVER (PARTITION BY order_id, line_no) > 1, 'repeated_number', NULL)
    ]
    FROM stored_lines
    UNION ALL
    SELECT 'stored_versions', order_version_id, [
        if(order_id NOT IN (SELECT order_id FROM stored_orders), 'orphan', NULL),
        if(count(*) OVER (PARTITION BY order_id, version_number) > 1, 'repeated_number', NULL)
    ]
    FROM stored_versions
    UNION ALL
    SELECT 'payload_rows', batch_seq || ':' || row_pos, [
        if(length(order_external_id) > 250, 'id_too_long', NULL),
        if(length(sku) > 64, 'sku_too_long', NULL),
        if(length(currency) > 3, 'currency_too_long', NULL),
        if(
            order_external_id IS NULL OR order_date IS NULL OR line_no IS NULL OR sku IS NULL
                OR qty IS NULL OR unit_price_cents IS NULL,
            'required_null', NULL
        )
    ]
    FROM payload_rows
)
SELECT * FROM (SELECT table_name, row_id, unnest(rules) AS rule FROM verdicts)
WHERE rule IS NOT NULL
