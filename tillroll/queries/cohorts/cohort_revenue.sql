-- uses: purchases
SELECT
    cohort_month, cohort_index, cohort_size, sales::DOUBLE AS sales, profit::DOUBLE AS profit,
    (sum(sales) OVER ages)::DOUBLE / cohort_size AS cumulative_sales_per_customer,
    (sum(profit) OVER ages)::DOUBLE / cohort_size AS cumulative_profit_per_customer
FROM (
    SELECT
        cohort_month, cohort_index, cohort_size, coalesce(sum(sales), 0) AS sales,
        coalesce(sum(profit), 0) AS profit
    FROM (
        SELECT
            cohort_month, count(DISTINCT customer_id) AS cohort_size,
            unnest(generate_series(0, max(months_observed)))::INT AS cohort_index
        FROM purchases
        GROUP BY 1
    )
    LEFT JOIN purchases USING (cohort_month, cohort_index)
    GROUP BY ALL
)
WINDOW ages AS (PARTITION BY cohort_month ORDER BY cohort_index)
