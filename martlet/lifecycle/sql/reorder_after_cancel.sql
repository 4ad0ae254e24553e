-- Each canceled purchase with the customer's first delivered one in the week after it.
-- uses: purchase_history
SELECT c.user_id, c.order_id, c.purchase_ts, d.order_id AS next_order_id, d.spend AS next_spend,
       (epoch_us(d.purchase_ts) - epoch_us(c.purchase_ts)) // 1000000 AS wait_seconds
FROM (FROM purchase_history WHERE canceled) c
LEFT JOIN (FROM purchase_history WHERE NOT canceled) d
    ON d.user_id = c.user_id AND d.purchase_ts > c.purchase_ts AND d.purchase_ts <= c.purchase_ts + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY c.user_id, c.order_id ORDER BY d.purchase_ts, d.order_id) = 1
