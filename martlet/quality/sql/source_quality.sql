-- The number of rows that break each assumption of the mart.
-- uses: eligible_orders, normalize_reviews
SELECT 'surplus_buyer_rows' AS check_name, count(buyer_id) - count(DISTINCT buyer_id) AS violations FROM market_users
UNION ALL SELECT 'surplus_order_rows', count(order_id) - count(DISTINCT order_id) FROM market_orders
UNION ALL SELECT 'orders_without_buyer', count(*) FROM market_orders ANTI JOIN market_users USING (buyer_id)
UNION ALL SELECT 'null_user_id', count(*) FROM market_users WHERE user_id IS NULL
UNION ALL SELECT 'null_region', count(*) FROM market_users WHERE region IS NULL
UNION ALL SELECT 'null_purchase_ts', count(*) FROM market_orders WHERE order_purchase_ts IS NULL
UNION ALL SELECT 'items_null_amount', count(*) FROM order_items WHERE price IS NULL OR delivery_cost IS NULL
UNION ALL SELECT 'delivered_without_items', count(*)
          FROM market_orders ANTI JOIN order_items USING (order_id) WHERE order_status = 'Доставлено'
UNION ALL SELECT 'eligible_without_payments', count(*) FROM eligible_orders ANTI JOIN order_payments USING (order_id)
UNION ALL SELECT 'scores_above_5', count(*) FROM order_reviews WHERE review_score > 5
UNION ALL SELECT 'scores_out_of_range', count(*) FROM normalize_reviews WHERE review_score NOT BETWEEN 1 AND 5
