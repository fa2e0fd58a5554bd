SELECT *
FROM (
    SELECT
        row_id, order_id, order_date, ship_date,
        order_date IS NOT NULL AND read_order IS NULL AS bad_order_date,
        ship_date IS NOT NULL AND read_ship IS NULL AS bad_ship_date,
        coalesce(read_ship < read_order, false) AS ships_before_order,
        (order_id || order_date || customer_id || customer_name || segment || region || category
            || sub_category) IS NULL AS missing_key,
        coalesce(sales, 0) = 0 OR profit IS NULL AS no_margin
    FROM (
        SELECT *,
            regexp_extract(COLUMNS('(.*)_date$'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                .replace('/0000', '/').try_strptime('%m/%d/%Y') AS 'read_\1'
        FROM order_lines
    )
)
WHERE bad_order_date OR bad_ship_date OR ships_before_order OR missing_key OR no_margin
