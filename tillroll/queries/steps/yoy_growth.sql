-- uses: monthly_features
SELECT order_month, sales_yoy_growth, profit_yoy_growth FROM monthly_features
