-- Every distinct version of an order that has an id and a time.
SELECT DISTINCT order_id, buyer_id, order_status, order_purchase_ts
FROM market_orders
WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
