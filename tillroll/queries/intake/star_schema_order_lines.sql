SELECT
    concat_ws('-', l_orderkey, l_linenumber, l_partkey, l_suppkey, units) AS row_id,
    o_orderkey AS order_id, o_orderdate::DATE AS order_date, l_shipdate::DATE AS ship_date,
    o_orderpriority AS ship_mode, c_custkey AS customer_id, c_name AS customer_name,
    c_mktsegment AS segment, n_name AS country, r_name AS region, p_type AS category,
    p_brand AS sub_category, p_partkey AS product_id, p_name AS product_name,
    (price * (1 - rebate))::DOUBLE AS sales, units AS quantity, rebate::DOUBLE AS discount,
    (price * (1 - rebate) - units * try_cast(p_retailprice::VARCHAR AS DECIMAL(24, 2)))::DOUBLE
        AS profit,
    year(o_orderdate)::INT AS order_year,
    date_trunc('month', o_orderdate)::DATE AS order_month,
    strftime(o_orderdate, '%Y-%m') AS order_yearmonth,
    (l_shipdate::DATE - o_orderdate::DATE)::INT AS ship_days
FROM (
    SELECT *,
        try_cast(trunc(l_quantity) AS INT) AS units,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(24, 2)) AS price,
        try_cast(l_discount::VARCHAR AS DECIMAL(12, 2)) AS rebate
    FROM lineitem
)
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
JOIN part ON l_partkey = p_partkey
