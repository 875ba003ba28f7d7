WITH items AS (
    SELECT DISTINCT order_id, sku FROM stored_lines
),
shares AS (
    SELECT sku, count(*) / (SELECT count(DISTINCT order_id) FROM items) AS share
    FROM items
    GROUP BY sku
),
pairs AS (
    SELECT order_id, a.sku AS sku_a, b.sku AS sku_b
    FROM items a JOIN items b USING (order_id)
    WHERE a.sku < b.sku
    QUALIFY count(*) OVER (PARTITION BY a.sku, b.sku) >= 10
),
sets AS (
    SELECT sku_a, sku_b, NULL AS sku_c, count(*) AS baskets FROM pairs GROUP BY ALL
    UNION ALL
    SELECT sku_a, sku_b, sku, count(*)
    FROM pairs JOIN items USING (order_id)
    WHERE sku > sku_b
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT sets.*,
    baskets / (SELECT count(DISTINCT order_id) FROM items)
        / (a.share * b.share * coalesce(c.share, 1)) AS lift
FROM sets
JOIN shares a ON a.sku = sku_a
JOIN shares b ON b.sku = sku_b
LEFT JOIN shares c ON c.sku = sku_c
