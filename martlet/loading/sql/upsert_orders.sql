-- The orders after each changed order's latest update.
SELECT order_id, buyer_id, order_status, order_purchase_ts
FROM market_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT order_id, buyer_id, order_status, order_purchase_ts
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_ts DESC, update_id DESC) = 1 AND NOT is_deleted
