submitted AS (
    SELECT *, coalesce(regexp_matches(order_external_id, '[^\t-\r\x{85}\p{Z}]'), false) AS has_id
    FROM payload_rows
),
resolved AS (
    SELECT * EXCLUDE (order_date, line_no), order_date AS submitted_date,
        line_no AS submitted_line_no,
        CASE WHEN has_id THEN
            arg_min(order_date, row_pos) FILTER (order_date IS NOT NULL) OVER submission
        END AS order_date,
        CASE WHEN has_id THEN coalesce(
            line_no, row_number() OVER (submission ORDER BY line_no NULLS FIRST, row_pos)
        )::INT END AS line_no
    FROM submitted
    WINDOW submission AS (PARTITION BY batch_seq, order_external_id)
),
checked AS (
    SELECT *,
        has_id AND row_number() OVER (
            PARTITION BY batch_seq, order_external_id, line_no
            ORDER BY submitted_line_no NULLS FIRST, row_pos
        ) > 1 AS is_duplicate,
        CASE
            WHEN NOT has_id THEN 'missing_external_id'
            WHEN order_date IS NULL THEN 'missing_order_date'
        END AS header_fault,
        CASE
            WHEN qty IS NULL OR qty <= 0 THEN 'bad_qty'
            WHEN unit_price_cents IS NULL OR unit_price_cents <= 0 THEN 'bad_price'
            WHEN sku IS NULL OR NOT regexp_matches(sku, '[^\t-\r\x{85}\p{Z}]') THEN 'missing_sku'
            WHEN currency IS DISTINCT FROM 'ZAR' THEN 'bad_currency'
            WHEN customer_code IS NULL OR customer_code = '' THEN 'missing_customer'
        END AS line_fault
    FROM resolved
),
validated AS (
    SELECT *,
        coalesce(header_fault, if(is_duplicate, 'duplicate_line_no', line_fault), 'valid') AS status
    FROM checked
),
valid AS (
    SELECT *, qty AS quantity, qty::BIGINT * unit_price_cents AS line_value
    FROM validated
    WHERE status = 'valid'
)
