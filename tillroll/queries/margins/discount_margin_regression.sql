-- uses: line_margins
SELECT
    product_id, line_count, if(abs(a) <= 1e-9, 0, a) AS intercept, if(abs(b) <= 1e-9, 0, b) AS slope,
    CASE WHEN intercept > 0 AND slope < 0 THEN -intercept / slope END AS break_even_discount
FROM (
    SELECT
        product_id, count(*) AS line_count,
        CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(clipped, discount) END AS a,
        CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(clipped, discount) END AS b
    FROM line_margins
    WHERE product_id IS NOT NULL AND discount IS NOT NULL
    GROUP BY 1
)
