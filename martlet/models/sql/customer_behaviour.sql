-- The known customers' spend, and the unscaled features in which clusters and outliers are found.
-- uses: customer_features
SELECT user_id, region, total_order_costs,
       ln(1 + total_orders) AS log_orders,
       ln(1 + ifnull(lifetime_seconds, 0) / 86400) AS log_lifetime_days,
       ln(1 + greatest(ifnull(avg_order_cost, 0), 0)) AS log_order_cost,
       ifnull(canceled_orders_ratio, 0)::DOUBLE AS cancel_share,
       used_installments, used_money_transfer
FROM customer_features
WHERE user_id IS NOT NULL
