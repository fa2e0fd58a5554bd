-- uses: lines
SELECT
    measure, value_count, round_even(COLUMNS(* EXCLUDE (measure, value_count)) * 100, 0) / 100
FROM (
    SELECT
        measure, count(x) AS value_count, sum(x)::DOUBLE / count(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x)::DOUBLE AS min_value,
        quantile_cont(x::DOUBLE, 0.25) AS q1, quantile_cont(x::DOUBLE, 0.5) AS q2,
        quantile_cont(x::DOUBLE, 0.75) AS q3, max(x)::DOUBLE AS max_value
    FROM (SELECT unnest(['sales', 'quantity', 'discount', 'profit']) AS measure)
    LEFT JOIN (
        SELECT
            unnest(['sales', 'quantity', 'discount', 'profit']) AS measure,
            unnest([sales, quantity, discount, profit]) AS x
        FROM lines
    ) USING (measure)
    GROUP BY measure
)
