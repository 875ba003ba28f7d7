WITH RECURSIVE accounts AS (
    SELECT customer_code, order_id, sum(quantity::BIGINT * unit_price_cents) AS amount
    FROM stored_lines
    WHERE regexp_matches(customer_code, '[^\t-\r\x{85}\p{Z}]')
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.customer_code AS near, b.customer_code AS far
    FROM accounts a JOIN accounts b USING (order_id)
),
reach AS (
    SELECT near, far FROM links
    UNION
    SELECT reach.near, links.far FROM reach JOIN links ON links.near = reach.far
)
SELECT customer_code, group_code, count(*) OVER members AS group_size, total,
    sum(total) OVER members::BIGINT AS group_total
FROM (SELECT customer_code, sum(amount)::BIGINT AS total FROM accounts GROUP BY ALL)
JOIN (SELECT near AS customer_code, min(far) AS group_code FROM reach GROUP BY ALL)
    USING (customer_code)
WINDOW members AS (PARTITION BY group_code)
