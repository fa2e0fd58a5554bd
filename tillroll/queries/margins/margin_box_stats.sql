-- uses: line_margins
SELECT
    category, count(*) AS line_count, q1, q2, q3,
    least(q1, min(margin) FILTER (margin >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(margin) FILTER (margin <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM line_margins
JOIN (
    SELECT
        category, quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.5) AS q2,
        quantile_cont(margin, 0.75) AS q3
    FROM line_margins
    GROUP BY 1
) USING (category)
GROUP BY category, q1, q2, q3
