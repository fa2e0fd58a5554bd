-- uses: scored_customers
SELECT
    segment_rfm, count(*) AS customer_rows, count(*) / sum(count(*)) OVER () AS row_share,
    sum(monetary)::DOUBLE / nullif(sum(sum(monetary)) OVER (), 0)::DOUBLE AS revenue_share
FROM scored_customers
WHERE segment_rfm IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
