-- uses: scored_customers
SELECT customer_id, customer_name, segment, r_score, f_score, m_score FROM scored_customers
