-- uses: lines
SELECT
    order_id, coalesce(sum(sales), 0)::DOUBLE AS order_total_sales,
    coalesce(sum(profit), 0)::DOUBLE AS order_total_profit, count(row_id) AS order_line_items
FROM lines
WHERE order_id IS NOT NULL
GROUP BY 1
