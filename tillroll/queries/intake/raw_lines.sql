-- The order lines as delivered.
SELECT * FROM order_lines
