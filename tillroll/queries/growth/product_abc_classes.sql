-- uses: lines
WITH products AS (
    SELECT category, product_id, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
    FROM lines
    WHERE category IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *,
        row_number() OVER best_first AS sales_rank,
        sum(greatest(sales, 0)) OVER best_first AS so_far,
        sum(greatest(sales, 0)) OVER (PARTITION BY category) AS all_sales
    FROM products
    WINDOW best_first AS (PARTITION BY category ORDER BY sales DESC, product_id)
)
SELECT
    category, product_id, sales::DOUBLE AS sales, profit::DOUBLE AS profit, sales_rank,
    so_far::DOUBLE / nullif(all_sales, 0)::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - greatest(ranked.sales, 0) < 0.80 * all_sales THEN 'A'
        WHEN so_far - greatest(ranked.sales, 0) < 0.95 * all_sales THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
