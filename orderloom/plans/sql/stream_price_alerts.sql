-- with: usual_prices
SELECT batch_seq, row_pos, order_external_id, sku, unit_price_cents, median_price,
    if(unit_price_cents > median_price, 'high', 'low') AS direction
FROM payload_rows JOIN usual_prices USING (sku)
WHERE unit_price_cents >= 10 * median_price::BIGINT
    OR unit_price_cents BETWEEN 1 AND median_price // 10
