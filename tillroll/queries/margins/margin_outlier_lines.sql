-- uses: margin_box_stats
SELECT
    row_id, order_id, product_id, category, sales::DOUBLE AS sales, discount::DOUBLE AS discount,
    profit::DOUBLE AS profit, margin, if(margin < whisker_low, 'low', 'high') AS side,
    if(margin < whisker_low, whisker_low, whisker_high) AS whisker
FROM line_margins JOIN margin_box_stats USING (category)
WHERE margin NOT BETWEEN whisker_low AND whisker_high
