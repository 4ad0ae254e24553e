-- The spell that each customer spent in each segment.
-- uses: scoped_orders, segment_bounds
WITH counted AS (
    SELECT user_id, region, min(order_purchase_ts) AS moment,
           count(*) OVER (PARTITION BY user_id, region ORDER BY moment) AS orders
    FROM scoped_orders
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
    GROUP BY user_id, region, order_id
)
SELECT user_id, region, label AS segment, min(moment) AS valid_from,
       lead(valid_from) OVER (PARTITION BY user_id, region ORDER BY valid_from) AS valid_to,
       min(orders) AS orders_at_entry
FROM counted JOIN segment_bounds ON orders BETWEEN fewest AND most
GROUP BY user_id, region, label
