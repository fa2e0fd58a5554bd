-- uses: lines
SELECT
    region, order_year,
    row_number() OVER (PARTITION BY region, order_year ORDER BY loss, product_id, sub_category)::INT
        AS loss_rank,
    sub_category, product_id, sales::DOUBLE AS sales, loss::DOUBLE AS profit,
    loss::DOUBLE / (sum(loss) OVER (PARTITION BY region, order_year))::DOUBLE AS loss_share,
    avg_discount
FROM (
    SELECT
        region, order_year, sub_category, product_id, coalesce(sum(sales), 0) AS sales,
        sum(profit) AS loss, sum(discount)::DOUBLE / count(discount) AS avg_discount
    FROM lines
    WHERE (region || order_year || sub_category || product_id) IS NOT NULL
    GROUP BY ALL
    HAVING loss < 0
)
QUALIFY loss_rank <= 10
