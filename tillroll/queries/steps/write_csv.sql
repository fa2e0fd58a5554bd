-- uses: sorted_csv_export
SELECT * EXCLUDE (line_no) FROM sorted_csv_export
