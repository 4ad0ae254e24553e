-- Purchases without a payment from an hour before to a day after.
SELECT DISTINCT order_id, order_purchase_ts, order_purchase_ts + INTERVAL 24 HOUR AS due_ts
FROM market_orders o
WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL AND NOT EXISTS (
    FROM order_payments p
    WHERE p.order_id = o.order_id
      AND payment_ts BETWEEN order_purchase_ts - INTERVAL 1 HOUR AND order_purchase_ts + INTERVAL 24 HOUR
)
