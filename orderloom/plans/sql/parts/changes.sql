compared AS (
    SELECT v.*, s.order_line_id,
        {c: v.customer_code, s: v.sku, q: v.quantity, p: v.unit_price_cents, y: v.currency} AS now,
        coalesce(
            lag(now) OVER (PARTITION BY v.order_external_id, v.line_no ORDER BY batch_seq),
            CASE WHEN s.order_line_id IS NOT NULL THEN
                {c: s.customer_code, s: s.sku, q: s.quantity, p: s.unit_price_cents, y: s.currency}
            END
        ) AS was
    FROM valid v LEFT JOIN matchable s USING (order_external_id, line_no)
),
changes AS (
    SELECT *,
        CASE
            WHEN was IS NULL THEN 'new'
            WHEN was IS NOT DISTINCT FROM now THEN 'unchanged'
            ELSE 'changed'
        END AS change_type
    FROM compared
),
applied AS (
    SELECT * FROM changes WHERE change_type <> 'unchanged'
)
