-- The export with each row id's latest change applied.
SELECT * FROM order_lines ANTI JOIN order_line_changes USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM order_line_changes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
