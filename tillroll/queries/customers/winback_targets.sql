-- uses: customer_rfm_by_id
SELECT
    customer_id, customer_name, region, segment_rfm, recency, monetary, favourite_sub_category,
    row_number() OVER (ORDER BY monetary DESC, customer_id) AS target_rank
FROM customer_rfm_by_id
LEFT JOIN (
    SELECT
        customer_id,
        any_value(customer_name ORDER BY order_date DESC, customer_name) AS customer_name,
        any_value(region ORDER BY order_date DESC, region) AS region
    FROM lines
    WHERE order_date IS NOT NULL
    GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sub_category AS favourite_sub_category
    FROM lines
    WHERE sub_category IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY coalesce(sum(sales), 0) DESC, sub_category
    ) = 1
) USING (customer_id)
WHERE segment_rfm IN ('At Risk', 'Cant Lose Them')
