-- uses: changed_raw_lines as raw_lines, dashboard_data
SELECT * FROM dashboard_data
