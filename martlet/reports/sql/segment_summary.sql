-- Customers, mean orders and cost per order in each segment.
-- uses: segmented_customers
SELECT segment, total_users,
       $rounded(orders, mart_rows) AS avg_orders_per_user,
       $rounded(cost, orders) AS avg_order_cost_weighted
FROM (
    SELECT segment, count(DISTINCT user_id) AS total_users, count(*) AS mart_rows,
           sum(total_orders) AS orders, sum(total_order_costs) AS cost
    FROM segmented_customers
    GROUP BY ALL
)
