-- Each buyer's runs of orders with no pause above 30 minutes.
WITH marked AS (
    SELECT buyer_id, order_id, order_purchase_ts AS moment,
           moment > lag(moment) OVER (PARTITION BY buyer_id ORDER BY moment) + INTERVAL 30 MINUTE AS after_pause
    FROM market_orders
    WHERE buyer_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
)
SELECT buyer_id, min(moment) AS session_start, max(moment) AS session_end, count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY buyer_id ORDER BY moment) AS pauses FROM marked)
GROUP BY buyer_id, pauses
