-- uses: lines
WITH series AS (
    SELECT DISTINCT region, sub_category
    FROM lines
    WHERE region IS NOT NULL AND sub_category IS NOT NULL AND order_month IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM lines
),
dense AS (
    SELECT region, sub_category, order_month, coalesce(sum(sales), 0) AS sales
    FROM (FROM series, months) LEFT JOIN lines USING (region, sub_category, order_month)
    GROUP BY ALL
),
trend AS (
    SELECT
        region, sub_category, own.order_month, month(own.order_month)::INT AS calendar_month,
        own.sales,
        sum(near.sales * if(abs(date_diff('month', own.order_month, near.order_month)) = 6, 1, 2))
            / 24 AS level
    FROM dense own JOIN dense near USING (region, sub_category)
    WHERE abs(date_diff('month', own.order_month, near.order_month)) <= 6
    GROUP BY ALL
    HAVING count(*) = 13 AND level > 0
)
SELECT
    region, sub_category, calendar_month, count(level)::INT AS years_used,
    avg(sales / level) AS seasonal_index
FROM (SELECT *, unnest(generate_series(1, 12))::INT AS calendar_month FROM series)
LEFT JOIN trend USING (region, sub_category, calendar_month)
GROUP BY ALL
