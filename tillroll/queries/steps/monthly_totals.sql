-- uses: month_sums
SELECT * REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit) FROM month_sums
