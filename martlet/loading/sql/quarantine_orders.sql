-- Every order row with the reason why it is kept or set aside.
WITH checked AS (
    SELECT *,
           CASE WHEN order_id IS NULL OR buyer_id IS NULL OR order_status IS NULL OR order_purchase_ts IS NULL
                    THEN 'missing_value'
                WHEN NOT EXISTS (FROM market_users u WHERE u.buyer_id = o.buyer_id) THEN 'unknown_buyer'
           END AS defect
    FROM market_orders o
)
SELECT order_id, buyer_id, order_status, order_purchase_ts, loaded_ts,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN count(DISTINCT (buyer_id, order_status, order_purchase_ts)) OVER (PARTITION BY defect, order_id) > 1
                THEN 'conflict'
            WHEN row_number() OVER (PARTITION BY defect, order_id ORDER BY loaded_ts) = 1 THEN 'ok'
            ELSE 'copy'
       END AS verdict
FROM checked
