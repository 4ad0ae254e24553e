-- For each quarter, the mart built from the orders, payments and reviews timed before it.
SELECT cutoff::DATE AS snapshot_date, mart.*
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH) AS quarters(cutoff),
LATERAL (
    WITH past_orders AS (SELECT * FROM market_orders WHERE order_purchase_ts < cutoff),
         past_payments AS (SELECT * FROM order_payments WHERE payment_ts < cutoff),
         past_reviews AS (SELECT * FROM order_reviews WHERE review_ts < cutoff)
    SELECT * FROM (
        WITH market_orders AS (SELECT * FROM past_orders),
             order_payments AS (SELECT * FROM past_payments),
             order_reviews AS (SELECT * FROM past_reviews)
        SELECT * FROM $query(customer_features)
    )
) AS mart
