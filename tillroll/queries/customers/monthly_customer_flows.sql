-- uses: purchases
WITH active AS (SELECT DISTINCT customer_id, order_month, cohort_index FROM purchases)
SELECT
    order_month, count(cohort_index) AS active_customers,
    count(*) FILTER (cohort_index = 0) AS new_customers,
    count(cohort_index) FILTER (was_active) AS retained_customers,
    count(*) FILTER (cohort_index > 0 AND was_active IS NULL) AS reactivated_customers,
    count(*) FILTER (cohort_index IS NULL AND was_active) AS lapsed_customers
FROM (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM active
)
LEFT JOIN (
    FROM active
    FULL JOIN (
        SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active
        FROM active
    ) USING (customer_id, order_month)
) USING (order_month)
GROUP BY 1
