-- uses: lines
SELECT *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM lines)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
