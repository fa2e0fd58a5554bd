-- uses: lines
WITH used AS (FROM lines WHERE sub_category IS NOT NULL AND region IS NOT NULL)
SELECT
    sub_category, region, coalesce(sum(profit), 0)::DOUBLE AS profit,
    row_total::DOUBLE AS sub_category_total,
    dense_rank() OVER (ORDER BY row_total DESC, sub_category)::INT AS row_position
FROM (
    FROM (SELECT sub_category, coalesce(sum(profit), 0) AS row_total FROM used GROUP BY 1),
        (SELECT DISTINCT region FROM used)
)
LEFT JOIN used USING (sub_category, region)
GROUP BY sub_category, region, row_total
