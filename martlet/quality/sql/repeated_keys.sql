-- Buyer and order ids with several rows.
SELECT 'market_users' AS table_name, buyer_id AS key_value, count(*) AS row_count,
       count(DISTINCT (user_id, region)) AS versions
FROM market_users WHERE buyer_id IS NOT NULL GROUP BY buyer_id HAVING count(*) > 1
UNION ALL
SELECT 'market_orders', order_id, count(*), count(DISTINCT (buyer_id, order_status, order_purchase_ts))
FROM market_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
