line_sums AS (
    SELECT order_id, count(*) AS line_count, sum(line_value)::BIGINT AS total,
        max(greatest(create_date, update_date)) AS written
    FROM valued_lines GROUP BY order_id
),
trails AS (
    SELECT order_id, count(*) AS version_rows, max(version_number) AS version_number,
        max(version_date) AS versioned
    FROM stored_versions GROUP BY order_id
),
placed AS (
    SELECT order_id, order_external_id, order_date, version_number,
        greatest(order_date::TIMESTAMP, created_date, modified_date, written, versioned)
            AS last_activity,
        if(last_activity < TIMESTAMP '2024-07-01', 'archive', 'live') AS location,
        coalesce(line_count, 0) AS line_count, coalesce(version_rows, 0) AS version_rows,
        coalesce(total, 0) AS total
    FROM stored_orders LEFT JOIN line_sums USING (order_id) LEFT JOIN trails USING (order_id)
)
