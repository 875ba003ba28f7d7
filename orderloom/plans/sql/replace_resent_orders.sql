-- with: validated, order_lines
WITH turns AS (
    SELECT order_external_id, batch_seq,
        row_number() OVER (PARTITION BY order_external_id ORDER BY batch_seq) AS turn
    FROM valid GROUP BY order_external_id, batch_seq
),
carried AS (
    SELECT order_external_id, line_no, turn, CASE WHEN status = 'valid' THEN
        {c: customer_code, s: sku, q: qty, p: unit_price_cents, y: currency} END AS sent
    FROM validated JOIN turns USING (order_external_id, batch_seq) WHERE NOT is_duplicate
    UNION ALL
    SELECT order_external_id, line_no, 0,
        {c: customer_code, s: sku, q: quantity, p: unit_price_cents, y: currency}
    FROM matchable
),
gaps AS (
    SELECT *, lag(turn) OVER (PARTITION BY order_external_id, line_no ORDER BY turn) AS last_carried
    FROM carried
),
lives AS (
    SELECT *, max(turn) FILTER (last_carried IS DISTINCT FROM turn - 1)
        OVER (PARTITION BY order_external_id, line_no ORDER BY turn) AS since
    FROM gaps
),
matched AS (
    SELECT *, last_value(sent IGNORE NULLS)
        OVER (PARTITION BY order_external_id, line_no, since ORDER BY turn) AS line
    FROM lives QUALIFY line IS NOT NULL
),
held AS (
    SELECT order_external_id, turn, line_no, '' AS repeat_id, line FROM matched
    UNION ALL
    SELECT order_external_id, turn, line_no, order_line_id,
        {c: customer_code, s: sku, q: quantity, p: unit_price_cents, y: currency}
    FROM matched JOIN order_lines USING (order_external_id, line_no)
    WHERE since = 0 AND order_line_id NOT IN (SELECT order_line_id FROM matchable)
),
steps AS (
    SELECT order_external_id, turn, count(*) FILTER (was.line IS NULL) AS lines_inserted,
        count(*) FILTER (
            was.line IS NOT NULL AND now.line IS NOT NULL AND was.line IS DISTINCT FROM now.line
        ) AS lines_overwritten,
        count(*) FILTER (now.line IS NULL) AS lines_deleted, count(now.line) AS line_count,
        sum(now.line.q::BIGINT * now.line.p)::BIGINT AS total
    FROM held now FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM held) was
        USING (order_external_id, turn, line_no, repeat_id)
    GROUP BY ALL
),
highest AS (
    SELECT order_external_id, max(version_number) AS stored_number
    FROM stored_orders JOIN stored_versions USING (order_id) GROUP BY ALL
)
SELECT order_external_id, batch_seq,
    (coalesce(stored_number, 0) + row_number() OVER (PARTITION BY order_external_id ORDER BY turn))::INT
        AS version_number,
    lines_inserted, lines_overwritten, lines_deleted, line_count, total
FROM steps JOIN turns USING (order_external_id, turn) LEFT JOIN highest USING (order_external_id)
WHERE lines_inserted + lines_overwritten + lines_deleted > 0
