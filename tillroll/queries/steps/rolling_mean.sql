-- uses: monthly_features
SELECT order_month, sales_3m_rollavg, profit_3m_rollavg FROM monthly_features
