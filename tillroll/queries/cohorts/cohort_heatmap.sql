-- uses: cohort_cells
SELECT
    strftime(cohort_month, '%Y-%m') AS cohort_label, cohort_index, cohort_size, active_customers,
    active_customers / cohort_size * 100 AS retention_pct
FROM cohort_cells
