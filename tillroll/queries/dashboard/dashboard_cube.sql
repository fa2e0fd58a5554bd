-- uses: customer_rfm_by_id
SELECT
    grouping(order_year, region, category, segment_rfm)::INT AS rolled_up,
    order_year, region, category, segment_rfm, count(*) AS line_count,
    coalesce(sum(sales), 0)::DOUBLE AS sales, coalesce(sum(profit), 0)::DOUBLE AS profit,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce(sum(profit), 0)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS margin
FROM lines LEFT JOIN customer_rfm_by_id USING (customer_id)
GROUP BY CUBE (order_year, region, category, segment_rfm)
HAVING count(*) > 0
