-- The feed's inserts with dates parsed and text trimmed.
-- uses: raw_inserts as raw_lines, normalised_lines
SELECT * FROM normalised_lines WHERE order_date IS NOT NULL
