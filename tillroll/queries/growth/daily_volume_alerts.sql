-- uses: lines
WITH counted AS (
    SELECT region, order_date, count(*) AS n
    FROM lines
    WHERE region IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
), days AS (
    SELECT region, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS order_date
    FROM (
        SELECT DISTINCT
            region, min(order_date) OVER () AS first_day, max(order_date) OVER () AS last_day
        FROM counted
    )
), compared AS (
    SELECT
        region, order_date, coalesce(n, 0) AS line_count,
        if(count(*) OVER past = 8, median(coalesce(n, 0)::DOUBLE) OVER past, NULL) AS usual_lines,
        mad(coalesce(n, 0)::DOUBLE) OVER past AS spread
    FROM days LEFT JOIN counted USING (region, order_date)
    WINDOW past AS (
        PARTITION BY region, dayofweek(order_date) ORDER BY order_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    * EXCLUDE (spread),
    (line_count - usual_lines) / greatest(spread * 1.4826, sqrt(usual_lines), 1) AS deviations,
    coalesce(abs(deviations) > 4, false) AS is_alert
FROM compared
