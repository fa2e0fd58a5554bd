-- uses: rfm_attributes
SELECT * FROM (SELECT row_id, customer_id FROM lines) LEFT JOIN rfm_attributes USING (customer_id)
