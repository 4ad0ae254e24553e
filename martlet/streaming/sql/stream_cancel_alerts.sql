-- Three-day windows in which a quarter or more of a region's orders, and at least two, were canceled.
-- uses: eligible_orders
SELECT region, order_purchase_ts::DATE - days_back AS window_start, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_status = 'Отменено') AS canceled_orders,
       canceled_orders / order_count AS cancel_share
FROM (SELECT *, unnest([0, 1, 2]) AS days_back FROM eligible_orders)
WHERE region IS NOT NULL AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY region, window_start
HAVING canceled_orders >= 2 AND cancel_share >= 0.25
