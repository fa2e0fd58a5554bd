-- uses: monthly_totals
SELECT * REPLACE (
    round_even(sales * 100, 0) / 100 AS sales, round_even(profit * 100, 0) / 100 AS profit
)
FROM monthly_totals
