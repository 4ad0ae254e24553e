-- Customers with deliveries in at least three months running.
-- uses: eligible_orders
WITH delivered AS (
    SELECT user_id, order_id, date_trunc('month', order_purchase_ts)::DATE AS active_month
    FROM eligible_orders
    WHERE order_status = 'Доставлено' AND user_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
), streaks AS (
    SELECT user_id, count(DISTINCT active_month)::INTEGER AS streak_months,
           min(active_month) AS streak_start, max(active_month) AS streak_end
    FROM (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY active_month) AS place FROM delivered)
    GROUP BY user_id, active_month - to_months(place::INTEGER)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY streak_months DESC, streak_end DESC) = 1
)
SELECT *
FROM streaks
NATURAL JOIN (
    SELECT user_id, count(DISTINCT active_month)::INTEGER AS active_months, count(DISTINCT order_id) AS delivered_orders
    FROM delivered
    GROUP BY user_id
)
WHERE streak_months >= 3
