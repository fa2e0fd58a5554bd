-- uses apart: changed_monthly_features, monthly_features
SELECT
    now.*,
    CASE
        WHEN was.order_month IS NULL THEN 'new'
        WHEN (now.sales, now.profit, now.orders, now.customers)
            = (was.sales, was.profit, was.orders, was.customers) THEN 'same'
        ELSE 'restated'
    END AS refresh_status
FROM changed_monthly_features now LEFT JOIN monthly_features was USING (order_month)
