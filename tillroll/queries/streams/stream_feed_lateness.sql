SELECT
    changed_at::DATE AS change_day, change_type, count(*) AS deliveries,
    count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
    max(epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds,
    count(DISTINCT change_id) FILTER (
        regexp_extract(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            .replace('/0000', '/').try_strptime('%m/%d/%Y') IS NULL
    ) AS undated_changes
FROM order_line_changes
GROUP BY 1, 2
