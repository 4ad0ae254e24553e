-- Each order's latest update, with a summary of all its updates.
SELECT order_id, order_status, is_deleted, changed_ts,
       count(DISTINCT update_id) OVER same_order AS update_count,
       min(changed_ts) FILTER (NOT is_deleted AND order_status = 'Отменено') OVER same_order AS first_canceled_ts
FROM order_updates
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_ts DESC, update_id DESC) = 1
