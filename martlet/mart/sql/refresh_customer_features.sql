-- The mart built afresh from the updated orders.
-- uses: upsert_orders
WITH market_orders AS (SELECT * FROM upsert_orders)
SELECT * FROM $query(customer_features)
