-- uses: lines
SELECT
    count(*) AS raw_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lines)) AS raw_duplicates,
    count(*) - (SELECT count(*) FROM lines) AS cleaned_duplicates,
    (SELECT count(*) FROM lines) AS clean_rows,
    (SELECT count(row_id) FROM (SELECT row_id FROM lines GROUP BY 1 HAVING count(*) > 1))
        AS reused_row_ids
FROM raw_lines
