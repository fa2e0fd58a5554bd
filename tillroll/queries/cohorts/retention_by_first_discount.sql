-- uses: purchases
SELECT
    first_discounted, cohort_index, count(*) AS eligible_customers,
    count(active) AS active_customers, count(active) / count(*) AS retention
FROM (
    SELECT
        customer_id,
        first(coalesce(discount, 0) > 0 ORDER BY order_date, discount DESC) AS first_discounted,
        unnest(generate_series(0, max(months_observed)))::INT AS cohort_index
    FROM purchases
    GROUP BY 1
)
LEFT JOIN (SELECT DISTINCT customer_id, cohort_index, true AS active FROM purchases)
    USING (customer_id, cohort_index)
GROUP BY 1, 2
