-- The rows that each table loses with the customers who last ordered before 2023.
-- uses: customer_features
WITH expired AS (
    SELECT user_id FROM market_users JOIN market_orders USING (buyer_id) WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING count(*) = count(*) FILTER (order_purchase_ts < TIMESTAMP '2023-01-01')
), lost_buyers AS (
    SELECT buyer_id FROM market_users EXCEPT SELECT buyer_id FROM market_users ANTI JOIN expired USING (user_id)
), lost_orders AS (
    SELECT order_id FROM market_orders EXCEPT SELECT order_id FROM market_orders ANTI JOIN lost_buyers USING (buyer_id)
), lost_rows (table_name, key_value) AS (
    SELECT 'market_users', user_id FROM market_users JOIN expired USING (user_id)
    UNION ALL SELECT 'product_user_features', user_id FROM customer_features JOIN expired USING (user_id)
    UNION ALL SELECT 'market_orders', buyer_id FROM market_orders JOIN lost_buyers USING (buyer_id)
    UNION ALL SELECT 'order_items', order_id FROM order_items JOIN lost_orders USING (order_id)
    UNION ALL SELECT 'order_payments', order_id FROM order_payments JOIN lost_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', order_id FROM order_reviews JOIN lost_orders USING (order_id)
)
SELECT table_name, key_value, count(*) AS removed_rows FROM lost_rows GROUP BY ALL
