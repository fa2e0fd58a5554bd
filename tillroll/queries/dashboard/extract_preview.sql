-- uses: dashboard_data
WITH numbered AS (
    SELECT
        row_number() OVER (
            ORDER BY order_date, row_id, region, category, sales, profit, segment_rfm, cohort_month
        ) AS n,
        order_date, region, category, sales, profit, profit_margin, segment_rfm, cohort_month,
        cohort_index
    FROM dashboard_data
)
SELECT
    table_end, row_number() OVER (PARTITION BY table_end ORDER BY n)::INT AS place,
    * EXCLUDE (table_end, n)
FROM (
    (SELECT 'head' AS table_end, * FROM numbered ORDER BY n LIMIT 3)
    UNION ALL
    (SELECT 'tail', * FROM numbered ORDER BY n DESC LIMIT 3)
)
