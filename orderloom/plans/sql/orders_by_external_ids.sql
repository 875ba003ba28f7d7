-- with: details
SELECT DISTINCT lookup_id, details.*
FROM (SELECT lookup_id, unnest(external_ids) AS asked FROM order_lookups)
JOIN details ON order_external_id = asked
