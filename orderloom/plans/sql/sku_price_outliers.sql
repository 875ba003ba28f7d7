-- with: usual_prices
SELECT order_line_id, sku, unit_price_cents, median_price, sku_lines,
    if(unit_price_cents > median_price, 'high', 'low') AS direction
FROM stored_lines JOIN usual_prices USING (sku)
WHERE unit_price_cents >= 10 * median_price::BIGINT
    OR unit_price_cents BETWEEN 1 AND median_price // 10
