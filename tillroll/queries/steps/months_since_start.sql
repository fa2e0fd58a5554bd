-- uses: monthly_features
SELECT order_month, months_since_start FROM monthly_features
