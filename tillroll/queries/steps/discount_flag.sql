-- uses: clean_orders
SELECT row_id, discount, coalesce(discount > 0, false) AS discounted FROM clean_orders
