-- uses: rfm_history
SELECT
    now.quarter_end, coalesce(earlier.segment_rfm, '(none)') AS from_segment,
    now.segment_rfm AS to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY now.quarter_end, earlier.segment_rfm) AS from_share
FROM rfm_history now
LEFT JOIN rfm_history earlier
    ON earlier.customer_id = now.customer_id
    AND earlier.quarter_end = last_day(now.quarter_end - INTERVAL 3 MONTH)
GROUP BY now.quarter_end, earlier.segment_rfm, now.segment_rfm
