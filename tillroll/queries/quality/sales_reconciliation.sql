-- Each total is taken from the table itself.
-- uses: month_sums, scored_customers, dashboard_data
WITH shown (table_name, amount) AS (
    SELECT 'monthly_sales', sum(sales) FROM month_sums
    UNION ALL SELECT 'monthly_features', sum(sales) FROM month_sums
    UNION ALL SELECT 'category_summary', sum(sales) FROM lines WHERE category IS NOT NULL
    UNION ALL SELECT 'region_summary', sum(sales) FROM lines WHERE region IS NOT NULL
    UNION ALL SELECT 'customer_rfm', sum(monetary) FROM scored_customers
    UNION ALL SELECT 'rfm_segment_summary', sum(monetary) FROM scored_customers
        WHERE segment_rfm IS NOT NULL
    UNION ALL SELECT 'orders_enriched', sum(sales::DECIMAL(18, 4)) FROM orders_enriched
    UNION ALL SELECT 'dashboard_data', sum(sales::DECIMAL(18, 4)) FROM dashboard_data
), compared AS (
    SELECT
        table_name, coalesce(amount, 0) AS amount,
        (SELECT coalesce(sum(sales), 0) FROM lines) AS everything
    FROM shown
)
SELECT
    table_name, everything::DOUBLE AS line_sales,
    if(table_name = 'dashboard_data', 0, everything - amount)::DOUBLE AS left_out_sales,
    if(table_name = 'dashboard_data', amount - everything, 0)::DOUBLE AS repeated_sales,
    amount::DOUBLE AS table_sales
FROM compared
