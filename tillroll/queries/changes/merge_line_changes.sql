-- uses: changed_raw_lines as raw_lines, clean_orders
SELECT * FROM clean_orders
