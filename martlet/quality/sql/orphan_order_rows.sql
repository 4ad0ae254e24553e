-- Order ids that only items, payments or reviews know.
SELECT order_id,
       count(*) FILTER (kind = 'item') AS item_rows,
       count(*) FILTER (kind = 'payment') AS payment_rows,
       count(*) FILTER (kind = 'review') AS review_rows,
       sum(cost)::DECIMAL(20, 2) AS lost_cost
FROM (
    SELECT order_id, 'item' AS kind, price::DECIMAL(20, 2) + delivery_cost AS cost FROM order_items
    UNION ALL SELECT order_id, 'payment', NULL FROM order_payments
    UNION ALL SELECT order_id, 'review', NULL FROM order_reviews
)
ANTI JOIN market_orders USING (order_id)
GROUP BY order_id
