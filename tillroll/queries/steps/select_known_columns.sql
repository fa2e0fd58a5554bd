-- uses: clean_orders
SELECT
    row_id, order_id, order_date, ship_date, ship_mode, ship_days,
    * EXCLUDE (row_id, order_id, order_date, ship_date, ship_mode, ship_days)
FROM clean_orders
