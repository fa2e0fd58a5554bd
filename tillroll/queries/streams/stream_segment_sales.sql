-- uses apart: inserted_lines, customer_rfm_by_id
SELECT
    order_date + later::INT AS window_end, coalesce(segment_rfm, 'Unscored') AS segment_rfm,
    count(*) AS line_count, coalesce(sum(sales), 0)::DOUBLE AS sales,
    coalesce(sum(profit), 0)::DOUBLE AS profit
FROM inserted_lines LEFT JOIN customer_rfm_by_id USING (customer_id), range(7) days (later)
GROUP BY 1, 2
