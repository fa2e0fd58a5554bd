-- uses: customer_metrics
SELECT * FROM customer_metrics
