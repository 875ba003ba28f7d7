SELECT order_version_id, order_id, version_number, import_id, file_name,
    date_diff('microsecond', version_date, processed_utc) AS lag_micros
FROM stored_versions
LEFT JOIN import_audits
    ON processed_utc >= version_date AND processed_utc <= version_date + INTERVAL 5 SECOND
QUALIFY row_number() OVER (PARTITION BY order_version_id ORDER BY processed_utc, import_id) = 1
