-- uses apart: changed_customer_rfm, customer_rfm_by_id
SELECT
    customer_id, now.* EXCLUDE (customer_id), was.segment_rfm AS previous_segment_rfm,
    CASE
        WHEN was.frequency IS NULL THEN 'added'
        WHEN now.frequency IS NULL THEN 'removed'
        WHEN now.segment_rfm IS DISTINCT FROM was.segment_rfm THEN 'moved'
        ELSE 'stayed'
    END AS refresh_status
FROM changed_customer_rfm now FULL JOIN customer_rfm_by_id was USING (customer_id)
