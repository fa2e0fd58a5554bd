-- Exact totals per month.
-- uses: lines
SELECT
    order_month, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM lines
WHERE order_month IS NOT NULL
GROUP BY 1
