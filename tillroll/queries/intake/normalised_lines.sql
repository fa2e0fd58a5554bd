-- Raw lines with dates parsed and text trimmed, repeats still included.
-- uses: raw_lines
SELECT
    row_id, sales, quantity, discount, profit,
    nullif(
        regexp_extract(COLUMNS('_date$'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'), ''
    ).replace('/0000', '/').try_strptime('%m/%d/%Y')::DATE,
    regexp_replace(
        COLUMNS(* EXCLUDE (row_id, sales, quantity, discount, profit, order_date, ship_date)),
        '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
FROM raw_lines
