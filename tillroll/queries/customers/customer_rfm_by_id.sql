-- uses: customer_sums_by_id as customer_sums, customer_rfm
SELECT * FROM customer_rfm
