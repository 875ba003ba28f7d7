usual_prices AS (
    SELECT sku, count(*) AS sku_lines,
        list(unit_price_cents ORDER BY unit_price_cents)[(count(*) + 1) // 2] AS median_price
    FROM stored_lines
    WHERE unit_price_cents > 0
    GROUP BY sku
    HAVING count(*) >= 5
)
