-- uses: lines
SELECT
    row_id, order_date, ship_date, date_diff('month', order_date, ship_date)::INT AS months_to_ship
FROM lines
