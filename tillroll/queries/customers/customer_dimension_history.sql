-- uses: lines
WITH dated AS (
    SELECT * FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), pairs AS (
    SELECT customer_id, order_date, customer_name, segment
    FROM dated
    WHERE customer_name IS NOT NULL AND segment IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY count(*) DESC, customer_name, segment) = 1
), starts AS (
    SELECT * FROM pairs
    QUALIFY [customer_name, segment] IS DISTINCT FROM
        lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date)
), versions AS (
    SELECT
        customer_id, (row_number() OVER history)::INT AS version_number, customer_name, segment,
        if(version_number = 1, first_day, order_date) AS valid_from,
        lead(order_date) OVER history - 1 AS valid_to
    FROM starts
    JOIN (SELECT customer_id, min(order_date) AS first_day FROM dated GROUP BY 1) USING (customer_id)
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT v.*, count(*) AS line_count, coalesce(sum(d.sales), 0)::DOUBLE AS sales
FROM versions v JOIN dated d
    ON d.customer_id = v.customer_id
    AND d.order_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
