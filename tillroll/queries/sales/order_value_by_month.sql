-- uses: lines
SELECT
    order_month, count(*) AS orders, sum(sales)::DOUBLE / count(*) AS mean_value,
    quantile_cont(sales::DOUBLE, 0.5) AS median_value,
    quantile_cont(sales::DOUBLE, 0.9) AS p90_value, avg(items) AS mean_line_items,
    count(*) FILTER (profit < 0) / count(*) AS loss_share
FROM (
    SELECT
        min(order_month) AS order_month, coalesce(sum(sales), 0) AS sales, sum(profit) AS profit,
        count(row_id) AS items
    FROM lines
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE order_month IS NOT NULL
GROUP BY 1
