-- The 15 mart rows with three or more orders and the highest average cost.
-- uses: customer_features
SELECT user_id, region, total_orders, avg_order_cost
FROM customer_features
WHERE total_orders >= 3
ORDER BY avg_order_cost DESC NULLS FIRST, user_id NULLS LAST, region
LIMIT 15
