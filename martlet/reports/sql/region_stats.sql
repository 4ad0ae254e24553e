-- Volume, cost and habits of each mart region.
-- uses: customer_features
SELECT region, total_users, orders::BIGINT AS total_orders,
       $rounded(cost, orders) AS avg_order_cost,
       $rounded(100 * installments, orders) || '%' AS installment_order_ratio,
       $rounded(100 * promos, orders) || '%' AS promo_orders_ratio,
       $rounded(100 * cancelling, mart_rows) || '%' AS users_wt_cancel_ratio
FROM (
    SELECT region, count(DISTINCT user_id) AS total_users, count(*) AS mart_rows, sum(total_orders) AS orders,
           sum(total_order_costs) AS cost, sum(num_installment_orders) AS installments,
           sum(num_orders_with_promo) AS promos, sum(used_cancel) AS cancelling
    FROM customer_features
    GROUP BY ALL
)
