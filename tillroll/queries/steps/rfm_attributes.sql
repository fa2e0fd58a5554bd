-- uses: customer_rfm
SELECT
    customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, rfm_sum,
    segment_rfm, first_purchase AS customer_first_purchase
FROM customer_rfm
