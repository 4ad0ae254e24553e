-- Every delivered order's cost, by region.
-- uses: eligible_orders, order_costs
SELECT region, list(order_total_cost) AS costs
FROM (SELECT DISTINCT region, order_id FROM eligible_orders WHERE order_status = 'Доставлено')
NATURAL JOIN order_costs
WHERE region IS NOT NULL AND order_total_cost IS NOT NULL
GROUP BY region
