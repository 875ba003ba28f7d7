WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY customer_code) AS skus
    FROM (SELECT DISTINCT customer_code, sku FROM stored_lines WHERE customer_code IS NOT NULL)
    QUALIFY skus >= 10
)
SELECT a.customer_code AS customer_a, b.customer_code AS customer_b, count(*) AS shared_skus,
    count(*) / (a.skus + b.skus - count(*)) AS similarity
FROM ranges a JOIN ranges b ON a.sku = b.sku AND a.customer_code < b.customer_code
GROUP BY a.customer_code, b.customer_code, a.skus, b.skus
HAVING 10 * count(*) >= 3 * (a.skus + b.skus - count(*))
