-- uses: purchases
SELECT
    customer_id, order_id, order_date, sales::DOUBLE AS order_sales,
    row_number() OVER history AS order_number,
    (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
    (sum(sales) OVER history - sales)::DOUBLE AS prior_sales,
    count(*) OVER past_year AS orders_365d,
    coalesce(sum(sales) OVER past_year, 0)::DOUBLE AS sales_365d
FROM (
    SELECT customer_id, order_id, min(order_date) AS order_date, coalesce(sum(sales), 0) AS sales
    FROM purchases
    WHERE order_id IS NOT NULL
    GROUP BY 1, 2
)
WINDOW
    history AS (PARTITION BY customer_id ORDER BY order_date, order_id),
    past_year AS (
        PARTITION BY customer_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
