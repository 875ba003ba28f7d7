valued_lines AS (
    SELECT *, quantity::BIGINT * unit_price_cents AS line_value FROM stored_lines
),
order_lines AS (
    SELECT * FROM valued_lines JOIN stored_orders USING (order_id)
),
matchable AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY order_line_id) = 1
)
