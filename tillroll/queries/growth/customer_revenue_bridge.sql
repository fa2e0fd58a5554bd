-- uses: purchases
WITH spent AS (
    SELECT
        customer_id, order_year, year(min(cohort_month)) AS first_year,
        coalesce(sum(sales), 0) AS amount
    FROM purchases
    GROUP BY 1, 2
), paired AS (
    SELECT
        coalesce(now.order_year, was.order_year + 1) AS order_year, now.first_year,
        now.amount AS later, was.amount AS earlier
    FROM spent now
    FULL JOIN spent was ON now.customer_id = was.customer_id AND now.order_year = was.order_year + 1
), years AS (
    SELECT unnest(generate_series(min(order_year), max(order_year)))::INT AS order_year FROM spent
)
SELECT
    order_year, coalesce(sum(earlier), 0)::DOUBLE AS sales_year_before,
    coalesce(sum(-earlier) FILTER (later IS NULL), 0)::DOUBLE AS lapsed_sales,
    sum(if(later < earlier, later - earlier, 0))::DOUBLE AS contraction_sales,
    sum(if(later > earlier, later - earlier, 0))::DOUBLE AS expansion_sales,
    sum(if(earlier IS NULL AND first_year < order_year, later, 0))::DOUBLE AS reactivated_sales,
    sum(if(first_year = order_year, later, 0))::DOUBLE AS new_sales,
    coalesce(sum(later), 0)::DOUBLE AS sales,
    coalesce(sum(later) FILTER (earlier IS NOT NULL), 0)::DOUBLE / nullif(sales_year_before, 0)
        AS net_retention
FROM years LEFT JOIN paired USING (order_year)
GROUP BY 1
