-- with: details
SELECT * FROM details WHERE order_date > DATE '2025-03-03' AND order_date <= DATE '2026-01-01'
