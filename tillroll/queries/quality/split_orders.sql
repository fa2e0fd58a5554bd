-- uses: lines
SELECT
    order_id, count(*) AS line_count, coalesce(sum(sales), 0)::DOUBLE AS sales,
    count(DISTINCT order_month) > 1 AS several_months,
    count(DISTINCT region) > 1 AS several_regions,
    count(DISTINCT customer_id) > 1 AS several_customers
FROM lines
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING several_months OR several_regions OR several_customers
