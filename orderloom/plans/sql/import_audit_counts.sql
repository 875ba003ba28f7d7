-- with: validated, order_lines, changes
SELECT batch_seq, count(*) AS considered, count(a.row_pos) AS applied,
    count(*) FILTER (v.status <> 'valid') AS invalid,
    count(DISTINCT a.order_external_id) AS versions_added
FROM validated v LEFT JOIN applied a USING (batch_seq, row_pos)
GROUP BY batch_seq
