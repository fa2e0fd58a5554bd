-- uses: lines
SELECT row_id, order_date, ship_date, ship_days FROM lines
