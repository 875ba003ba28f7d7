-- with: details
SELECT * FROM details
