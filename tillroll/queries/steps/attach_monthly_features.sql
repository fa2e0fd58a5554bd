-- uses: orders_enriched
SELECT
    row_id, order_month, sales_3m_rollavg, profit_3m_rollavg, sales_yoy_growth, profit_yoy_growth,
    months_since_start
FROM orders_enriched
