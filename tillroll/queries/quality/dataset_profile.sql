-- uses: lines
SELECT
    count(*) AS row_count, 25 AS column_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
    count(DISTINCT product_id) AS products,
    coalesce(sum(sales), 0)::DOUBLE AS total_sales, coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM lines
