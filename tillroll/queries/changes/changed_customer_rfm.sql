-- Scores by customer id, computed afresh after the changes.
-- uses: changed_raw_lines as raw_lines, customer_rfm_by_id
SELECT * FROM customer_rfm_by_id
