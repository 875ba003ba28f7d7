-- with: order_lines
WITH coded AS (
    SELECT *, if(regexp_matches(customer_code, '[^\t-\r\x{85}\p{Z}]'), customer_code, NULL) AS code
    FROM valued_lines
),
chosen AS (
    SELECT order_id, first(code ORDER BY line_no, order_line_id) AS chosen_code
    FROM coded
    WHERE code IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, order_external_id, chosen_code AS customer_code, count(DISTINCT code) AS customers,
    coalesce(sum(line_value), 0)::BIGINT AS total,
    coalesce(sum(line_value) FILTER (code <> chosen_code), 0)::BIGINT AS moved_total
FROM stored_orders LEFT JOIN coded USING (order_id) LEFT JOIN chosen USING (order_id)
GROUP BY order_id, order_external_id, chosen_code
