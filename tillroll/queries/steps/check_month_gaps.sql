-- uses: month_sums
SELECT order_month FROM month_sums
