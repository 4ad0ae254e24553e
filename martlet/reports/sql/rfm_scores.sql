-- Scores from 1 to 5 by the share of a region's rows that are strictly worse.
-- uses: customer_features
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (PARTITION BY region ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (PARTITION BY region ORDER BY total_orders) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (PARTITION BY region ORDER BY spend) - 1) // n)::INTEGER AS m_score
FROM (
    SELECT user_id, region, (DATE '2025-01-01' - last_order_ts::DATE)::INTEGER AS recency_days, total_orders,
           ifnull(total_order_costs, 0)::DECIMAL(20, 2) AS spend, count(*) OVER (PARTITION BY region) AS n
    FROM customer_features
    WHERE user_id IS NOT NULL AND last_order_ts IS NOT NULL
)
