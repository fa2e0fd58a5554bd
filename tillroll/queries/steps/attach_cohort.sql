-- uses: first_purchase_month
SELECT
    row_id, customer_id, order_month, cohort_month,
    date_diff('month', cohort_month, order_month)::INT AS cohort_index
FROM lines LEFT JOIN first_purchase_month USING (customer_id)
