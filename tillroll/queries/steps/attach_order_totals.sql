-- uses: orders_enriched
SELECT row_id, order_id, sales, profit, order_total_sales, order_total_profit, order_line_items
FROM orders_enriched
