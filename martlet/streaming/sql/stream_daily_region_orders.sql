-- Distinct orders, cancellations and customers per day and region.
-- uses: eligible_orders
SELECT order_purchase_ts::DATE AS purchase_date, region, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_status = 'Отменено') AS canceled_orders,
       count(DISTINCT user_id) AS customers
FROM eligible_orders
WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY ALL
