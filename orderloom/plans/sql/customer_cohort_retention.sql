-- with: order_lines
WITH active AS (
    SELECT DISTINCT customer_code, date_trunc('month', created_date)::DATE AS active_month
    FROM order_lines
    WHERE customer_code IS NOT NULL
),
members AS (
    SELECT customer_code, min(active_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active
    GROUP BY customer_code
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_later,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (customer_code)
GROUP BY cohort_month, active_month, cohort_size
