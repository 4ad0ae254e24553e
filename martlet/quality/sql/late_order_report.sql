-- How long each day's orders took to first reach the warehouse.
SELECT purchase_date, count(*) AS order_count,
       count(*) FILTER (micros > 3600000000) AS late_over_hour,
       count(*) FILTER (micros > 24 * 3600000000) AS late_over_day,
       count(*) FILTER (micros > 168 * 3600000000) AS late_over_week,
       max(micros) // 1000000 AS max_lag_seconds
FROM (
    SELECT min(order_purchase_ts)::DATE AS purchase_date,
           greatest(epoch_us(min(loaded_ts)) - epoch_us(min(order_purchase_ts)), 0) AS micros
    FROM market_orders
    WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
    GROUP BY order_id
)
GROUP BY purchase_date
