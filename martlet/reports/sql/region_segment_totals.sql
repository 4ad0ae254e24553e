-- Mart totals by region and segment, by each alone, and overall.
-- uses: segmented_customers
SELECT ['region_segment', 'region', 'segment', 'total'][grouping(region, segment) + 1] AS grain,
       region, segment, count(DISTINCT user_id) AS total_users, count(*) AS mart_rows,
       sum(orders)::BIGINT AS total_orders, sum(cost)::DECIMAL(20, 2) AS total_cost,
       $rounded(total_cost, total_orders) AS avg_order_cost
FROM (SELECT user_id, region, segment, total_orders AS orders, total_order_costs AS cost FROM segmented_customers)
GROUP BY CUBE (region, segment)
HAVING count(*) > 0
