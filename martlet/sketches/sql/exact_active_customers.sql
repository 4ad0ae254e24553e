-- The distinct customers that the sketches estimate, at all four grains.
-- uses: eligible_orders
SELECT region, date_trunc('month', order_purchase_ts)::DATE AS order_month, count(DISTINCT user_id) AS users
FROM eligible_orders
WHERE user_id IS NOT NULL AND region IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY CUBE (region, order_month)
