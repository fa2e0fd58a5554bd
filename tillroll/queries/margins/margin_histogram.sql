-- uses: line_margins
WITH bins AS (
    SELECT
        i::INT AS bin_index, lo + i * ((hi - lo) / 60) AS bin_start,
        if(i = 59, hi, lo + (i + 1) * ((hi - lo) / 60)) AS bin_end
    FROM (
        SELECT
            if(min(clipped) = max(clipped), 0.5, 0) AS pad,
            min(clipped) - pad AS lo, max(clipped) + pad AS hi
        FROM line_margins
        HAVING count(*) > 0
    ), range(60) indexes (i)
)
SELECT bins.*, count(clipped) AS line_count
FROM bins
LEFT JOIN line_margins ON clipped >= bin_start AND clipped < if(bin_index = 59, 9, bin_end)
GROUP BY ALL
