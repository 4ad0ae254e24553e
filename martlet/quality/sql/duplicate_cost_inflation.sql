-- Mart costs beside those of a mart built from distinct account and order rows.
-- uses: customer_stats
WITH distinct_users AS (SELECT DISTINCT * FROM market_users),
     distinct_orders AS (SELECT DISTINCT order_id, buyer_id, order_status, order_purchase_ts FROM market_orders)
SELECT a.user_id, a.region, a.total_order_costs AS reported_cost, b.total_order_costs AS deduplicated_cost,
       (reported_cost - deduplicated_cost)::DECIMAL(20, 2) AS excess_cost
FROM customer_stats a
JOIN (
    WITH market_users AS (SELECT * FROM distinct_users), market_orders AS (SELECT * FROM distinct_orders)
    SELECT * FROM $query(customer_stats)
) b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.region = b.region
WHERE reported_cost != deduplicated_cost
