-- The keys whose mart row differs once the orders are updated.
-- uses: customer_features, refresh_customer_features
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       coalesce(a.region, b.region) AS region,
       CASE WHEN a.region IS NULL THEN 'added' WHEN b.region IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(
           [name FOR name IN json_keys(to_json(a)) IF (to_json(a) ->> name) IS DISTINCT FROM (to_json(b) ->> name)], ','
       ) END AS changed_columns,
       ifnull(b.total_orders, 0) - ifnull(a.total_orders, 0) AS orders_delta,
       (ifnull(b.total_order_costs, 0) - ifnull(a.total_order_costs, 0))::DECIMAL(20, 2) AS cost_delta
FROM customer_features a
FULL JOIN refresh_customer_features b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.region = b.region
WHERE a IS DISTINCT FROM b
