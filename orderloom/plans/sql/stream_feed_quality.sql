-- with: validated
SELECT sent_at::DATE AS sent_day, status, count(*) AS row_count,
    count(DISTINCT batch_seq) AS batch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sent_day) AS day_share
FROM validated
GROUP BY sent_day, status
