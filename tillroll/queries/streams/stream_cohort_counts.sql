-- uses: cohort_counts
SELECT * FROM cohort_counts
