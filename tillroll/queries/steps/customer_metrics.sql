-- uses: customer_sums
SELECT * EXCLUDE (pool, identity) REPLACE (monetary::DOUBLE AS monetary) FROM customer_sums
