-- The mean five-point score of each order in the mart.
-- uses: scoped_orders, normalize_reviews
SELECT order_id, avg(review_score) AS review_score
FROM (SELECT DISTINCT order_id FROM scoped_orders)
LEFT JOIN normalize_reviews USING (order_id)
GROUP BY ALL
