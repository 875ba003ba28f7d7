WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY processed_utc, import_id) AS turn
    FROM import_audits
),
days AS (
    SELECT processed_utc::DATE AS import_day, count(*) AS imports,
        count(*) FILTER (turn > 1) AS reimports, sum(considered)::BIGINT AS considered,
        sum(applied)::BIGINT AS applied, sum(invalid)::BIGINT AS invalid
    FROM numbered
    GROUP BY ALL
)
SELECT *, considered - applied - invalid AS unchanged,
    invalid / nullif(considered, 0) AS invalid_rate,
    sum(invalid) OVER earlier / nullif(sum(considered) OVER earlier, 0) AS prior_rate,
    invalid_rate IS NOT NULL AND prior_rate IS NOT NULL
        AND invalid * sum(considered) OVER earlier > 2 * considered * sum(invalid) OVER earlier
        AS alert
FROM days
WINDOW earlier AS (
    ORDER BY import_day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
