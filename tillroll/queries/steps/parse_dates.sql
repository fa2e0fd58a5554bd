SELECT * REPLACE (
    regexp_extract(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
        .replace('/0000', '/').try_strptime('%m/%d/%Y')::DATE AS order_date,
    regexp_extract(ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
        .replace('/0000', '/').try_strptime('%m/%d/%Y')::DATE AS ship_date,
    sales::DOUBLE AS sales, discount::DOUBLE AS discount, profit::DOUBLE AS profit
)
FROM order_lines
