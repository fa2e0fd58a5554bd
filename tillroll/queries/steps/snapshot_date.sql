-- uses: lines
SELECT max(order_date) + 1 AS snapshot_date FROM lines
