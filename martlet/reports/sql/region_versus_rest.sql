-- Each region's measures beside those of all other regions' mart rows pooled.
-- uses: eligible_orders, order_costs, payment_flags
WITH customers AS (
    SELECT user_id, region, count(DISTINCT order_id) AS orders,
           ifnull(sum(order_total_cost) FILTER (order_status = 'Доставлено'), 0) AS cost,
           count(DISTINCT order_id) FILTER (used_installments = 1) AS installments,
           bool_or(order_status = 'Отменено')::INTEGER AS cancelling
    FROM eligible_orders NATURAL LEFT JOIN order_costs NATURAL LEFT JOIN payment_flags
    WHERE region IS NOT NULL
    GROUP BY user_id, region
), regions AS (
    SELECT region, count(DISTINCT user_id) AS total_users, count(*) AS mart_rows, sum(orders) AS orders,
           sum(cost) AS cost, sum(installments) AS installments, sum(cancelling) AS cancelling
    FROM customers
    GROUP BY region
)
SELECT region, total_users, orders::BIGINT AS total_orders,
       cost::DOUBLE / nullif(orders, 0) AS avg_order_cost,
       (sum(cost) OVER rest)::DOUBLE / nullif(sum(orders) OVER rest, 0) AS rest_avg_order_cost,
       installments / nullif(orders, 0) AS installment_share,
       sum(installments) OVER rest / nullif(sum(orders) OVER rest, 0) AS rest_installment_share,
       cancelling / mart_rows AS cancel_user_share,
       sum(cancelling) OVER rest / sum(mart_rows) OVER rest AS rest_cancel_user_share
FROM regions
WINDOW rest AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
