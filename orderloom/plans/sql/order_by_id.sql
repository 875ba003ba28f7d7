-- with: details
SELECT DISTINCT lookup_id, details.*
FROM order_lookups JOIN details ON details.order_id = lower(order_lookups.order_id)
