-- uses: ranked_customers
SELECT
    customer_id, customer_name, segment, recency, frequency, monetary::DOUBLE AS monetary,
    recency_rank, frequency_rank, monetary_rank
FROM ranked_customers
