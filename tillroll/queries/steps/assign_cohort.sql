-- uses: purchases
SELECT DISTINCT customer_id, order_month, cohort_month, cohort_index FROM purchases
