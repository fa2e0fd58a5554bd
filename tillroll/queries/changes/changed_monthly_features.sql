-- The monthly trend table, computed afresh after the changes.
-- uses: changed_raw_lines as raw_lines, monthly_features
SELECT * FROM monthly_features
