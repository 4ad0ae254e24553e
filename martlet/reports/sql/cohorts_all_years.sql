-- Mart rows by region and the month in which they begin.
-- uses: customer_features
SELECT region, cohort_month, new_users, orders::BIGINT AS total_orders,
       $rounded(cost, orders) AS avg_order_cost,
       $rounded(ratings, rated_rows) AS avg_rating,
       $rounded(transfers, mart_rows) AS money_used_ratio,
       ((2 * lifetime_days + mart_rows) // (2 * mart_rows))::BIGINT AS avg_lifetime_days
FROM (
    SELECT region, date_trunc('month', first_order_ts)::DATE AS cohort_month,
           count(DISTINCT user_id) AS new_users, count(*) AS mart_rows,
           sum(total_orders) AS orders, sum(total_order_costs) AS cost,
           sum(avg_order_rating) FILTER (num_orders_with_rating > 0) AS ratings,
           count(*) FILTER (num_orders_with_rating > 0) AS rated_rows,
           sum(used_money_transfer) AS transfers, sum(lifetime_seconds // 86400) AS lifetime_days
    FROM customer_features
    WHERE first_order_ts IS NOT NULL
    GROUP BY ALL
)
