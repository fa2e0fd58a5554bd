-- uses: normalised_lines
SELECT
    row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, region, state, city, postal_code, category, sub_category, product_id, product_name,
    sales::DOUBLE AS sales, quantity, discount::DOUBLE AS discount, profit::DOUBLE AS profit
FROM normalised_lines
