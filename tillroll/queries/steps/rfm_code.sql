-- uses: scored_customers
SELECT customer_id, customer_name, segment, r_score, f_score, m_score, rfm_score, rfm_sum
FROM scored_customers
