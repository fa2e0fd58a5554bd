-- Metrics per customer id.
-- uses: lines
SELECT
    0 AS pool, customer_id AS identity, customer_id,
    ((SELECT max(order_date) FROM lines) - max(order_date) + 1)::INT AS recency,
    count(DISTINCT order_id) AS frequency, coalesce(sum(sales), 0) AS monetary,
    min(order_date) AS first_purchase, max(order_date) AS last_purchase,
    coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
