-- uses: cohort_cells
SELECT
    count(DISTINCT cohort_month) AS cohorts, count(DISTINCT cohort_index) AS offsets,
    avg(active_customers / cohort_size) FILTER (cohort_index = 1) * 100 AS avg_month1_pct,
    coalesce(sum(active_customers) FILTER (cohort_index = 1), 0)
        / sum(active_customers) FILTER (cohort_index = 0) * 100 AS pooled_month1_pct
FROM cohort_cells
