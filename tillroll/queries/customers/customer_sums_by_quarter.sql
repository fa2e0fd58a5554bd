-- Metrics per customer id from the lines up to each quarter's end.
-- uses: lines
WITH seen AS (
    SELECT *, max(order_date) OVER (PARTITION BY quarter_end) AS latest
    FROM (
        SELECT last_day(unnest(generate_series(
            date_trunc('quarter', min(order_date)), max(order_date), INTERVAL 3 MONTH
        )) + INTERVAL 2 MONTH) AS quarter_end
        FROM lines
    )
    JOIN lines ON order_date <= quarter_end
)
SELECT
    quarter_end AS pool, customer_id AS identity, quarter_end, customer_id,
    (max(latest) - max(order_date) + 1)::INT AS recency, count(DISTINCT order_id) AS frequency,
    coalesce(sum(sales), 0) AS monetary
FROM seen
WHERE customer_id IS NOT NULL
GROUP BY quarter_end, customer_id
