-- with: validated
SELECT customer_code, count(*) AS submitted,
    count(*) FILTER (status = 'valid') AS valid,
    count(*) FILTER (status = 'missing_external_id') AS missing_external_id,
    count(*) FILTER (status = 'missing_order_date') AS missing_order_date,
    count(*) FILTER (status = 'duplicate_line_no') AS duplicate_line_no,
    count(*) FILTER (status = 'bad_qty') AS bad_qty,
    count(*) FILTER (status = 'bad_price') AS bad_price,
    count(*) FILTER (status = 'missing_sku') AS missing_sku,
    count(*) FILTER (status = 'bad_currency') AS bad_currency,
    count(*) FILTER (status = 'missing_customer') AS missing_customer,
    count(*) FILTER (status <> 'valid') / count(*) AS reject_rate
FROM validated
GROUP BY customer_code
