-- uses: trim_strings
SELECT DISTINCT * FROM trim_strings
