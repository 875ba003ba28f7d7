SELECT order_version_id, order_id, version_number AS old_number,
    row_number() OVER trail::INT AS new_number, version_date AS valid_from,
    lead(version_date) OVER trail AS valid_to
FROM stored_versions
WINDOW trail AS (PARTITION BY order_id ORDER BY version_date, version_number, order_version_id)
