-- The three busiest regions by the orders purchased up to the end of each month.
-- uses: eligible_orders
WITH calendar AS (
    SELECT unnest(generate_series(
               date_trunc('month', min(order_purchase_ts)), max(order_purchase_ts), INTERVAL 1 MONTH
           ))::DATE AS as_of_month
    FROM eligible_orders
), totals AS (
    SELECT as_of_month, region, count(DISTINCT order_id) AS order_count
    FROM calendar JOIN eligible_orders ON order_purchase_ts < as_of_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, (row_number() OVER by_size)::INTEGER AS rank,
       order_count - ifnull(lead(order_count) OVER by_size, 0) AS lead_over_next
FROM totals
WINDOW by_size AS (PARTITION BY as_of_month ORDER BY order_count DESC, region NULLS LAST)
QUALIFY rank <= 3
