-- uses: line_margins
SELECT
    i::INT AS point_index, point AS margin,
    avg(exp(-pow((point - clipped) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
    density * n * (hi - lo) / 60 AS scaled_count
FROM line_margins, (
    SELECT *, lo + i * (hi - lo) / 199 AS point
    FROM (
        SELECT
            count(*) AS n, min(clipped) AS lo, max(clipped) AS hi,
            stddev_samp(clipped) * pow(n, -0.2) AS h
        FROM line_margins
        HAVING lo < hi
    ), range(200) indexes (i)
)
GROUP BY i, point, n, lo, hi, h
