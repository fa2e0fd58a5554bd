-- uses: lines
WITH sold AS (
    SELECT
        order_month, category, if(quantity > 0 AND sales IS NOT NULL, product_id, NULL) AS product,
        coalesce(sum(sales), 0) AS amount, sum(quantity) AS units
    FROM lines
    WHERE order_month IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT
        coalesce(now.order_month, was.order_month + INTERVAL 1 YEAR)::DATE AS order_month,
        coalesce(now.category, was.category) AS category,
        CASE
            WHEN coalesce(now.product, was.product) IS NULL THEN 'other'
            WHEN was.product IS NULL THEN 'new'
            WHEN now.product IS NULL THEN 'dropped'
            ELSE 'continued'
        END AS kind,
        coalesce(now.amount, 0) AS later, coalesce(was.amount, 0) AS earlier,
        was.amount::DOUBLE / was.units * (now.units - was.units) AS volume,
        now.amount::DOUBLE - was.amount::DOUBLE / was.units * now.units AS price
    FROM sold now
    FULL JOIN sold was ON now.category = was.category
        AND now.product IS NOT DISTINCT FROM was.product
        AND now.order_month = was.order_month + INTERVAL 1 YEAR
)
SELECT
    order_month, category, sum(earlier)::DOUBLE AS sales_year_before,
    sum(if(kind = 'new', later, 0))::DOUBLE AS new_products,
    sum(if(kind = 'dropped', -earlier, 0))::DOUBLE AS dropped_products,
    sum(if(kind = 'continued', volume, 0)) AS volume_effect,
    sum(if(kind = 'continued', price, 0)) AS price_effect,
    sum(if(kind = 'other', later - earlier, 0))::DOUBLE AS other_effect,
    sum(later)::DOUBLE AS sales
FROM paired
WHERE order_month >= (SELECT min(order_month) + INTERVAL 1 YEAR FROM lines)
    AND order_month <= (SELECT max(order_month) FROM lines)
GROUP BY 1, 2
