-- Customers with their three ranks.
-- uses: customer_sums
SELECT *,
    CASE WHEN recency IS NOT NULL THEN rank() OVER (PARTITION BY pool ORDER BY recency) END
        AS recency_rank,
    row_number() OVER (PARTITION BY pool ORDER BY frequency, identity) AS frequency_rank,
    rank() OVER (PARTITION BY pool ORDER BY monetary) AS monetary_rank
FROM customer_sums
