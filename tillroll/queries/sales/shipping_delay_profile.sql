-- uses: lines
SELECT
    order_month, region, ship_mode, count(*) AS line_count,
    count(*) - count(ship_days) AS unknown_lines,
    count(*) FILTER (ship_days < 0) AS negative_lines, avg(ship_days) AS mean_days,
    quantile_cont(ship_days::DOUBLE, 0.5) AS median_days,
    quantile_cont(ship_days::DOUBLE, 0.95) AS p95_days, max(ship_days) AS max_days
FROM lines
WHERE order_month IS NOT NULL AND region IS NOT NULL AND ship_mode IS NOT NULL
GROUP BY ALL
