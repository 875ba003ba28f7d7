SELECT request_id, received_at, lag(request_id) OVER alike AS previous_request_id,
    date_diff('microsecond', lag(received_at) OVER alike, received_at) AS gap_micros
FROM (SELECT DISTINCT * FROM api_posts WHERE body IS NOT NULL)
WINDOW alike AS (PARTITION BY body ORDER BY received_at, request_id)
QUALIFY gap_micros <= 600000000
