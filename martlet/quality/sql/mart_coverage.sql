-- Distinct orders by how far they get on their way into the mart.
-- uses: eligible_orders, scoped_orders, order_costs
SELECT CASE WHEN order_id IN (SELECT order_id FROM scoped_orders) THEN 'in_mart'
            WHEN order_id IN (SELECT order_id FROM eligible_orders WHERE region IS NOT NULL) THEN 'other_region'
            WHEN order_id IN (SELECT order_id FROM eligible_orders) THEN 'no_region'
            WHEN is_closed THEN 'unknown_buyer'
            ELSE 'status_not_closed'
       END AS stage,
       count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share,
       sum(order_total_cost)::DECIMAL(20, 2) AS total_cost
FROM (
    SELECT order_id, bool_or(order_status IN ('Доставлено', 'Отменено')) AS is_closed
    FROM market_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
NATURAL LEFT JOIN order_costs
GROUP BY stage
