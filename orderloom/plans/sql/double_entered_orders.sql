-- with: order_lines
WITH contents AS (
    SELECT order_id, order_external_id, created_date, count(*) AS line_count,
        sum(line_value)::BIGINT AS total,
        list(struct_pack(customer_code, sku, quantity) ORDER BY customer_code, sku, quantity)
            AS content
    FROM order_lines
    GROUP BY ALL
)
SELECT order_id, order_external_id, lag(order_id) OVER alike AS earlier_order_id, line_count, total
FROM contents
WINDOW alike AS (PARTITION BY content ORDER BY created_date, order_id)
QUALIFY created_date <= lag(created_date) OVER alike + INTERVAL 168 HOUR
