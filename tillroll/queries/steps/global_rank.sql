-- uses: ranked_customers
SELECT customer_id, customer_name, segment, frequency, frequency_rank FROM ranked_customers
