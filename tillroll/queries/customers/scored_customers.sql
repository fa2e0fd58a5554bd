-- Customers with scores and a segment, and monetary still decimal.
-- uses: ranked_customers
SELECT
    * EXCLUDE (pool, identity, recency_rank, frequency_rank, monetary_rank, r, f, m),
    r AS r_score, f AS f_score, m AS m_score, r::VARCHAR || f || m AS rfm_score, r + f + m AS rfm_sum,
    CASE
        WHEN r IS NULL THEN NULL
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
        WHEN r >= 4 AND f <= 2 THEN 'New Customers'
        WHEN least(r, f, m) >= 3 THEN 'Potential Loyalists'
        WHEN r <= 2 AND f >= 4 THEN 'At Risk'
        WHEN r <= 2 AND f >= 2 AND m >= 3 THEN 'Cant Lose Them'
        WHEN greatest(r, f, m) <= 2 THEN 'Lost'
        WHEN r >= 3 AND f <= 2 AND m <= 2 THEN 'Promising'
        ELSE 'Needs Attention'
    END AS segment_rfm
FROM (
    SELECT *,
        6 - if(recency_rank = 1, 1, ceil(5 * (recency_rank - 1) / (count(recency) OVER everyone - 1)))::INT AS r,
        if(frequency_rank = 1, 1, ceil(5 * (frequency_rank - 1) / (count(*) OVER everyone - 1)))::INT AS f,
        if(monetary_rank = 1, 1, ceil(5 * (monetary_rank - 1) / (count(*) OVER everyone - 1)))::INT AS m
    FROM ranked_customers
    WINDOW everyone AS (PARTITION BY pool)
)
