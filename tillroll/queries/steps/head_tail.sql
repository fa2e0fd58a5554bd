-- uses: monthly_totals
SELECT
    table_end, row_number() OVER (PARTITION BY table_end ORDER BY order_month)::INT AS place,
    * EXCLUDE (table_end)
FROM (
    (SELECT 'head' AS table_end, * FROM monthly_totals ORDER BY order_month LIMIT 6)
    UNION ALL
    (SELECT 'tail', * FROM monthly_totals ORDER BY order_month DESC LIMIT 6)
)
ORDER BY table_end, place
