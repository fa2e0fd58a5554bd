-- The cleaned lines, with money still decimal.
-- uses: normalised_lines
SELECT DISTINCT
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, region, state, city, postal_code, category, sub_category, product_id, product_name,
    sales, quantity, discount, profit,
    year(order_date)::INT AS order_year,
    date_trunc('month', order_date)::DATE AS order_month,
    strftime(order_date, '%Y-%m') AS order_yearmonth,
    (ship_date - order_date)::INT AS ship_days
FROM normalised_lines
