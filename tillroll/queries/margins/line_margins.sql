-- The lines that have a margin, with that margin as it is and clipped.
-- uses: lines
SELECT *, profit::DOUBLE / sales::DOUBLE AS margin, greatest(-1, least(1, margin)) AS clipped
FROM lines
WHERE sales <> 0 AND profit IS NOT NULL
