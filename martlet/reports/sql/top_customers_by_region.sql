-- Each region's 15 repeat customers with the highest average cost.
-- uses: customer_features
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY avg_order_cost DESC, user_id))::INTEGER AS region_rank,
       user_id, total_orders, avg_order_cost, avg_order_cost::DOUBLE / nullif(usual_cost, 0) AS times_region_cost
FROM customer_features
JOIN (
    SELECT region, sum(total_order_costs)::DOUBLE / sum(total_orders) AS usual_cost FROM customer_features GROUP BY ALL
) USING (region)
WHERE total_orders >= 3 AND user_id IS NOT NULL AND avg_order_cost IS NOT NULL
QUALIFY region_rank <= 15
