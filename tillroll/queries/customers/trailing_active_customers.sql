-- uses: purchases
SELECT
    as_of,
    count(DISTINCT customer_id) FILTER (order_date = as_of) AS active_1d,
    count(DISTINCT customer_id) FILTER (order_date > as_of - 30) AS active_30d,
    count(DISTINCT customer_id) FILTER (order_date > as_of - 90) AS active_90d,
    count(DISTINCT customer_id) AS active_365d
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM purchases
)
LEFT JOIN (SELECT DISTINCT customer_id, order_date FROM purchases)
    ON order_date BETWEEN as_of - 364 AND as_of
GROUP BY 1
