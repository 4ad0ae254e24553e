-- The customer mart.
-- uses: customer_stats
SELECT user_id, region, first_order_ts, last_order_ts, lifetime_seconds, total_orders,
       ifnull(avg_order_rating::DECIMAL(24, 11), -1)::DECIMAL(20, 2) AS avg_order_rating,
       num_orders_with_rating, num_canceled_orders,
       $rounded(num_canceled_orders, total_orders) AS canceled_orders_ratio,
       total_order_costs,
       $rounded(total_order_costs, total_orders) AS avg_order_cost,
       num_installment_orders, num_orders_with_promo,
       ifnull(used_money_transfer, 0) AS used_money_transfer,
       ifnull(used_installments, 0) AS used_installments,
       used_cancel
FROM customer_stats
