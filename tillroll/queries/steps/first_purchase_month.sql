-- uses: lines
SELECT customer_id, min(order_month) AS cohort_month
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY 1
