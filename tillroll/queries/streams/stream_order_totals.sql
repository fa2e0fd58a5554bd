-- uses: changed_raw_lines as raw_lines, order_totals
SELECT * FROM order_totals
