-- uses: lines
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM lines)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT
        AS companion_rank,
    b.product_id AS companion_id,
    count(*) AS shared_orders,
    count(*) / a.orders AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM held) / b.orders AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
QUALIFY companion_rank <= 10
