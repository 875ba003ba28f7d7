-- with: order_lines
WITH spend AS (
    SELECT customer_code, sku, sum(line_value)::BIGINT AS total, sum(quantity)::BIGINT AS units,
        count(DISTINCT order_id) AS order_count
    FROM valued_lines
    WHERE customer_code IS NOT NULL
    GROUP BY ALL
)
SELECT customer_code,
    row_number() OVER (PARTITION BY customer_code ORDER BY total DESC, sku)::INT AS sku_rank,
    sku, total, units, order_count,
    sum(total) OVER (PARTITION BY customer_code)::BIGINT AS customer_total
FROM spend
QUALIFY sku_rank <= 5
