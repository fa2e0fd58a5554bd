-- uses: lines
WITH dense AS (
    SELECT
        product_id, order_month, coalesce(sum(sales), 0) AS sales,
        coalesce(sum(profit), 0) AS profit, count(DISTINCT order_id) AS orders
    FROM (
        SELECT
            product_id,
            unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
                AS order_month
        FROM lines
        WHERE product_id IS NOT NULL
        GROUP BY 1
    )
    LEFT JOIN lines USING (product_id, order_month)
    GROUP BY 1, 2
)
SELECT
    product_id, order_month, sales::DOUBLE AS sales, profit::DOUBLE AS profit, orders,
    (sum(sales) OVER recent)::DOUBLE / count(*) OVER recent AS sales_3m_rollavg,
    (sum(profit) OVER recent)::DOUBLE / count(*) OVER recent AS profit_3m_rollavg,
    sales::DOUBLE / nullif(lag(sales, 12) OVER months, 0)::DOUBLE - 1 AS sales_yoy_growth,
    profit::DOUBLE / nullif(lag(profit, 12) OVER months, 0)::DOUBLE - 1 AS profit_yoy_growth,
    (row_number() OVER months - 1)::INT AS months_since_start,
    rank() OVER (PARTITION BY order_month ORDER BY dense.sales DESC) AS sales_rank
FROM dense
WINDOW
    months AS (PARTITION BY product_id ORDER BY order_month),
    recent AS (PARTITION BY product_id ORDER BY order_month ROWS 2 PRECEDING)
