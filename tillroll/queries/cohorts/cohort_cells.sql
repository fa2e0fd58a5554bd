-- Every cohort with every observed index.
-- uses: cohort_counts
SELECT *
FROM (
    FROM (
        SELECT cohort_month, active_customers AS cohort_size FROM cohort_counts WHERE cohort_index = 0
    ), (SELECT DISTINCT cohort_index FROM cohort_counts)
)
LEFT JOIN cohort_counts USING (cohort_month, cohort_index)
