-- Each inserted line of the feed once.
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM (SELECT DISTINCT * FROM order_line_changes WHERE change_type = 'insert')
