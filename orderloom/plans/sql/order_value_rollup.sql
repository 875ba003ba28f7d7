-- with: order_lines
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([
            order_date, date_trunc('month', order_date), date_trunc('year', order_date), NULL
        ])::DATE AS period_start
    FROM order_lines
)
SELECT grain, period_start, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_code) AS customer_count, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(line_value)::BIGINT AS total
FROM periods
GROUP BY ALL
