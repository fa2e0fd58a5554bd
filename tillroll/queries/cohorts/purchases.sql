-- Lines with a customer and a date, with the customer's cohort.
-- uses: lines
SELECT *,
    min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS cohort_index,
    date_diff('month', cohort_month, max(order_month) OVER ()) AS months_observed
FROM lines
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
