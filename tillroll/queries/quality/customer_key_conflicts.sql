-- uses: lines
SELECT
    customer_id, variants, name_count, segment_count, line_count,
    line_count * (variants - 1) AS extra_rows, (sales * (variants - 1))::DOUBLE AS extra_sales
FROM (
    SELECT
        customer_id, count(DISTINCT (customer_name, segment)) AS variants,
        count(DISTINCT customer_name) AS name_count, count(DISTINCT segment) AS segment_count
    FROM lines
    WHERE customer_name IS NOT NULL AND segment IS NOT NULL
    GROUP BY 1
)
JOIN (
    SELECT customer_id, count(*) AS line_count, coalesce(sum(sales), 0) AS sales
    FROM lines
    GROUP BY 1
) USING (customer_id)
WHERE variants > 1
