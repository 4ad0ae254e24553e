-- The values with at least a hundredth of their column's non-null rows, found by counting every value.
SELECT source_column, key_value, count(*) AS approx_rows
FROM (
    SELECT 'market_orders.buyer_id' AS source_column, buyer_id::VARCHAR AS key_value FROM market_orders
    UNION ALL SELECT 'order_items.order_id', order_id::VARCHAR FROM order_items
    UNION ALL SELECT 'market_users.region', region FROM market_users
)
WHERE key_value IS NOT NULL
GROUP BY source_column, key_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY source_column)
