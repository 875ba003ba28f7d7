-- with: validated, order_lines, changes, settled
WITH gains AS (
    SELECT order_external_id, arg_max(order_date, batch_seq) AS new_date,
        count(DISTINCT batch_seq) AS new_versions, count(*) FILTER (was IS NULL) AS new_lines,
        sum(line_value - coalesce(was.q::BIGINT * was.p, 0))::BIGINT AS new_value
    FROM applied GROUP BY order_external_id
)
SELECT order_external_id, order_id, if(new_date IS NULL, 'archive', 'live') AS location,
    coalesce(new_date, order_date) AS order_date,
    coalesce(coalesce(version_number, 0) + new_versions, version_number)::INT AS version_number,
    line_count + coalesce(new_lines, 0) AS line_count,
    version_rows + coalesce(new_versions, 0) AS version_rows,
    total + coalesce(new_value, 0) AS total
FROM placed LEFT JOIN gains USING (order_external_id)
WHERE placed.location = 'archive' AND order_external_id IN (SELECT order_external_id FROM valid)
