-- uses: lines
WITH places AS (
    SELECT
        depth, [country, region, state, city][:depth] AS path,
        coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit,
        count(DISTINCT customer_id) AS customers
    FROM lines, (VALUES (1), (2), (3), (4)) levels (depth)
    WHERE list_count(path) = depth
    GROUP BY 1, 2
)
SELECT
    own.depth, own.path[1] AS country, own.path[2] AS region, own.path[3] AS state,
    own.path[4] AS city, own.sales::DOUBLE AS sales, own.profit::DOUBLE AS profit, own.customers,
    own.profit::DOUBLE / nullif(own.sales, 0)::DOUBLE * 100 AS margin_pct,
    own.sales::DOUBLE / nullif(parent.sales, 0)::DOUBLE AS parent_share,
    rank() OVER (PARTITION BY parent.path ORDER BY own.sales DESC)::INT AS sales_rank
FROM places own LEFT JOIN places parent ON parent.path = own.path[:own.depth - 1]
