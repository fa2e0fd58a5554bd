-- uses: purchases
WITH waits AS (
    SELECT
        year(days[1])::INT AS cohort_year, len(days) > 1 AS came_back,
        (coalesce(days[2], (SELECT max(order_date) FROM purchases)) - days[1])::INT AS duration
    FROM (SELECT list_sort(list(DISTINCT order_date)) AS days FROM purchases GROUP BY customer_id)
)
SELECT *,
    product(1 - returned / at_risk) OVER (PARTITION BY cohort_year ORDER BY wait_days)
        AS not_yet_returned
FROM (
    SELECT
        cohort_year, wait_days, count(*) AS at_risk,
        count(*) FILTER (came_back AND duration = wait_days) AS returned
    FROM (SELECT DISTINCT cohort_year, duration AS wait_days FROM waits WHERE came_back)
    JOIN waits USING (cohort_year)
    WHERE duration >= wait_days
    GROUP BY 1, 2
)
