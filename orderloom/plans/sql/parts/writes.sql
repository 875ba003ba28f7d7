highest AS (
    SELECT order_external_id, order_id, max(version_number) AS version_number
    FROM stored_orders LEFT JOIN stored_versions USING (order_id)
    GROUP BY ALL
),
ranked_writes AS (
    SELECT batch_seq, order_external_id, order_date, count(*) AS lines_written,
        list(
            struct_pack(
                line_no, customer_code, sku, quantity, unit_price_cents, currency, change_type
            )
            ORDER BY line_no
        ) AS written_lines,
        row_number() OVER (PARTITION BY order_external_id ORDER BY batch_seq) AS write_no
    FROM applied
    GROUP BY batch_seq, order_external_id, order_date
),
writes AS (
    SELECT w.*, (coalesce(h.version_number, 0) + write_no)::INT AS version_number,
        h.order_id IS NULL AND write_no = 1 AS new_order
    FROM ranked_writes w LEFT JOIN highest h USING (order_external_id)
)
