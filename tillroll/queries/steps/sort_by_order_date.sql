-- uses: clean_orders
SELECT * FROM clean_orders
ORDER BY order_date, row_id, COLUMNS(*)
