-- Builds the whole state for every day of arrival and the day before it.
-- uses: lines
WITH arrivals AS (SELECT DISTINCT received_at::DATE AS day FROM order_line_changes),
days AS (SELECT day FROM arrivals UNION SELECT day - 1 FROM arrivals),
winners AS (
    SELECT day, row_id, change_type, order_date, sales
    FROM days JOIN order_line_changes ON received_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
states AS (
    SELECT day, order_month, count(*) AS n, coalesce(sum(sales), 0) AS sales
    FROM (
        SELECT day, order_month, sales FROM (FROM days, lines) ANTI JOIN winners USING (day, row_id)
        UNION ALL
        SELECT
            day,
            date_trunc('month', regexp_extract(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                .replace('/0000', '/').try_strptime('%m/%d/%Y'))::DATE,
            sales
        FROM winners
        WHERE change_type <> 'delete'
    )
    WHERE order_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    day AS received_day, order_month,
    coalesce(was.n, 0) AS lines_before, coalesce(now.n, 0) AS lines_after,
    coalesce(was.sales, 0)::DOUBLE AS sales_before, coalesce(now.sales, 0)::DOUBLE AS sales_after
FROM states now
FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM states) was USING (day, order_month)
WHERE day IN (FROM arrivals) AND (lines_before <> lines_after OR sales_before <> sales_after)
