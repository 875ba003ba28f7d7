flagged AS (
    SELECT *, struct_pack(customer_code, sku, quantity, unit_price_cents) AS content,
        content IS DISTINCT FROM lag(content) OVER (
            PARTITION BY order_external_id, line_no ORDER BY batch_seq
        ) AS differs
    FROM valid
),
revised AS (
    SELECT *,
        sum(differs::INT) OVER (PARTITION BY order_external_id, line_no ORDER BY batch_seq)::INT
            AS revision
    FROM flagged
),
revisions AS (
    SELECT order_external_id, line_no, revision, content, line_value, min(batch_seq) AS from_batch,
        arg_min(sent_at, batch_seq) AS sent_at, count(*) AS submissions
    FROM revised
    GROUP BY ALL
)
