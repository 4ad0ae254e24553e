-- Delivered and canceled order rows, once per matching account row.
SELECT order_id, user_id, region, order_status, order_purchase_ts
FROM market_orders
JOIN market_users USING (buyer_id)
WHERE order_status IN ('Доставлено', 'Отменено')
