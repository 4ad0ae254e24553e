-- Each customer's distinct eligible orders.
-- uses: eligible_orders
SELECT user_id, order_id, min(order_purchase_ts) AS purchase_ts, bool_or(order_status = 'Отменено') AS canceled
FROM eligible_orders
WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY ALL
