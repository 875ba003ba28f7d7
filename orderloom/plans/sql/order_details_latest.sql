-- with: details
SELECT * FROM details
QUALIFY row_number() OVER (
    PARTITION BY order_line_id
    ORDER BY version_number DESC, version_date DESC, order_version_id DESC
) = 1
