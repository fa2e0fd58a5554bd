-- uses: lines
SELECT
    order_month, region, count(*) AS line_count, coalesce(sum(sales), 0)::DOUBLE AS sales,
    coalesce(sum(profit), 0)::DOUBLE AS profit, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers
FROM lines
WHERE order_month IS NOT NULL AND region IS NOT NULL
GROUP BY 1, 2
