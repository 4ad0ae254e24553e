-- Each purchase with what was known, at that moment, of the customer's earlier ones.
-- uses: purchase_history
WITH pairs AS (
    SELECT own.user_id, own.order_id, own.purchase_ts, past.order_id AS past_id, past.canceled, past.spend,
           past.purchase_ts >= own.purchase_ts - INTERVAL 90 DAYS AS recent
    FROM purchase_history AS own
    LEFT JOIN purchase_history AS past ON past.user_id = own.user_id AND past.purchase_ts < own.purchase_ts
), known AS (
    SELECT *,
           (SELECT bool_or(payment_installments > 1) FROM order_payments AS paid
            WHERE paid.order_id = past_id AND payment_ts < purchase_ts) AS installments,
           (SELECT bool_or(payment_type = 'промокод') FROM order_payments AS paid
            WHERE paid.order_id = past_id AND payment_ts < purchase_ts) AS promo,
           (SELECT avg(if(review_score > 5, review_score // 10, review_score)) FROM order_reviews AS review
            WHERE review.order_id = past_id AND review_ts < purchase_ts) AS rating
    FROM pairs
)
SELECT user_id, order_id, purchase_ts,
       count(past_id) AS prior_orders,
       count(*) FILTER (canceled) AS prior_canceled_orders,
       ifnull(sum(spend), 0)::DECIMAL(20, 2) AS prior_spend,
       count(*) FILTER (recent) AS orders_90d,
       ifnull(sum(spend) FILTER (recent), 0)::DECIMAL(20, 2) AS spend_90d,
       count(*) FILTER (installments) AS prior_installment_orders,
       count(*) FILTER (promo) AS prior_promo_orders,
       count(rating) AS prior_rated_orders,
       avg(rating) AS prior_avg_rating
FROM known
GROUP BY user_id, order_id, purchase_ts
