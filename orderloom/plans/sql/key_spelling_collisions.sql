WITH uses (key_kind, spelling, in_feed) AS (
    SELECT 'order_external_id', order_external_id, true FROM payload_rows
    UNION ALL SELECT 'customer_code', customer_code, true FROM payload_rows
    UNION ALL SELECT 'sku', sku, true FROM payload_rows
    UNION ALL SELECT 'order_external_id', order_external_id, false FROM stored_orders
    UNION ALL SELECT 'customer_code', customer_code, false FROM stored_lines
    UNION ALL SELECT 'sku', sku, false FROM stored_lines
)
SELECT key_kind, spelling, lower(rtrim(spelling, ' ')) AS folded,
    count(*) OVER (PARTITION BY key_kind, folded) AS spellings,
    count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS stored_rows
FROM uses
WHERE regexp_matches(spelling, '[^\t-\r\x{85}\p{Z}]')
GROUP BY key_kind, spelling
QUALIFY spellings > 1
