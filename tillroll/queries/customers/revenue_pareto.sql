-- uses: customer_sums_by_id
SELECT
    customer_id, monetary::DOUBLE AS monetary, row_number() OVER best_first AS revenue_rank,
    (sum(monetary) OVER best_first)::DOUBLE AS cumulative_sales,
    revenue_rank / count(*) OVER () AS customer_share,
    cumulative_sales / nullif(sum(monetary) OVER (), 0)::DOUBLE AS revenue_share
FROM customer_sums_by_id
WINDOW best_first AS (ORDER BY monetary DESC, customer_id)
