-- uses: lines
WITH spellings AS (
    SELECT column_name, spelling, count(*) AS line_count, coalesce(sum(sales), 0)::DOUBLE AS sales
    FROM lines
    UNPIVOT (spelling FOR column_name IN (customer_id, segment, region, category, sub_category))
    GROUP BY 1, 2
)
SELECT
    column_name, spelling,
    first(spelling) OVER (
        PARTITION BY column_name, lower(spelling) ORDER BY line_count DESC, spelling
    ) AS usual_spelling,
    line_count, sales
FROM spellings
QUALIFY spelling <> usual_spelling
