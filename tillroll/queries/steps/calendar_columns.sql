-- uses: lines
SELECT row_id, order_date, order_year, order_month, order_yearmonth FROM lines
