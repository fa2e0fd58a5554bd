-- uses: clean_orders
SELECT
    line_no, row_id, nullif(order_id, '') AS order_id, order_date, ship_date,
    nullif(COLUMNS([
        'ship_mode', 'customer_id', 'customer_name', 'segment', 'country', 'region', 'state', 'city',
        'postal_code', 'category', 'sub_category', 'product_id', 'product_name'
    ]), ''),
    sales, quantity, discount, profit, order_year, order_month, order_yearmonth, ship_days
FROM (
    SELECT *, row_number() OVER (ORDER BY order_date, row_id, clean_orders) AS line_no
    FROM clean_orders
)
