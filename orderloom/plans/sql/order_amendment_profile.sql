WITH trails AS (
    SELECT order_id, date_trunc('month', created_date)::DATE AS created_month,
        count(version_date) AS versions, list(version_date ORDER BY version_date) AS times,
        date_diff('microsecond', times[1], times[2]) // 1000000 AS wait
    FROM stored_orders LEFT JOIN stored_versions USING (order_id)
    GROUP BY order_id, created_date
)
SELECT created_month, count(*) AS order_count, sum(versions)::BIGINT AS version_rows,
    max(versions) AS most_versions, count(wait) AS amended_orders,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM trails
GROUP BY created_month
