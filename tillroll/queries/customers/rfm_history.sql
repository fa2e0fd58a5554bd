-- uses: customer_sums_by_quarter as customer_sums, customer_rfm
SELECT * EXCLUDE (rfm_score, rfm_sum) FROM customer_rfm
