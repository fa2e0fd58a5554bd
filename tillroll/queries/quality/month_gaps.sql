-- uses: lines
SELECT
    dimension, member,
    (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
    (order_month - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', previous, order_month) - 1)::INT AS missing_months
FROM (
    SELECT *, lag(order_month) OVER (PARTITION BY dimension, member ORDER BY order_month) AS previous
    FROM (
        SELECT
            unnest(['all', 'region', 'state', 'sub_category', 'product_id']) AS dimension,
            unnest(['all', region, state, sub_category, product_id]) AS member,
            order_month
        FROM lines
    )
    WHERE member IS NOT NULL
)
WHERE missing_months > 0
