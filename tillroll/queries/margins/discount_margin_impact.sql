-- uses: lines
WITH levels AS (
    SELECT
        sub_category, (coalesce(discount, 0) * 10000)::BIGINT AS discount_bp, count(*) AS line_count,
        coalesce(sum(sales), 0)::DOUBLE AS sales, coalesce(sum(profit), 0)::DOUBLE AS profit,
        coalesce(sum(profit), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS margin,
        count(*) FILTER (profit < 0) / count(*) AS loss_share
    FROM lines
    WHERE sub_category IS NOT NULL
    GROUP BY 1, 2
)
SELECT levels.*, full_price.margin AS undiscounted_margin
FROM levels LEFT JOIN (FROM levels WHERE discount_bp = 0) full_price USING (sub_category)
