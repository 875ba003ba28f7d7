-- with: validated
WITH RECURSIVE swaps AS (
    SELECT lag(sku) OVER (PARTITION BY order_external_id, line_no ORDER BY batch_seq) AS was, sku
    FROM valid
    QUALIFY was <> sku
),
counts AS (
    SELECT was AS sku, sku AS successor, count(*) AS swaps FROM swaps GROUP BY ALL
),
steps AS (
    SELECT a.sku, a.successor, a.swaps - coalesce(b.swaps, 0) AS net_swaps
    FROM counts a LEFT JOIN counts b ON b.sku = a.successor AND b.successor = a.sku
    WHERE net_swaps > 0
    QUALIFY row_number() OVER (PARTITION BY a.sku ORDER BY net_swaps DESC, a.successor) = 1
),
walks AS (
    SELECT sku, successor AS reached, [sku] AS passed FROM steps
    UNION ALL
    SELECT walks.sku, successor, list_append(passed, reached)
    FROM walks JOIN steps ON steps.sku = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT steps.*, reached AS final_sku, len(passed)::INT AS hops
FROM steps
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT sku FROM steps)) USING (sku)
