-- Unrounded aggregates of the order facts per customer and region.
-- uses: order_facts
SELECT user_id,
       region,
       min(order_purchase_ts) AS first_order_ts,
       max(order_purchase_ts) AS last_order_ts,
       (epoch_us(last_order_ts) - epoch_us(first_order_ts)) // 1000000 AS lifetime_seconds,
       count(DISTINCT order_id) AS total_orders,
       favg(review_score) AS avg_order_rating,
       count(DISTINCT order_id) FILTER (review_score IS NOT NULL) AS num_orders_with_rating,
       count(DISTINCT order_id) FILTER (canceled) AS num_canceled_orders,
       sum(if(canceled, 0, order_total_cost))::DECIMAL(20, 2) AS total_order_costs,
       count(DISTINCT order_id) FILTER (used_installments = 1) AS num_installment_orders,
       count(DISTINCT order_id) FILTER (used_promocode = 1) AS num_orders_with_promo,
       max(used_money_transfer) AS used_money_transfer,
       max(used_installments) AS used_installments,
       bool_or(canceled)::INTEGER AS used_cancel
FROM (SELECT *, order_status = 'Отменено' AS canceled FROM order_facts)
GROUP BY user_id, region
