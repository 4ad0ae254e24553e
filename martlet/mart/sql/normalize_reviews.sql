-- Every review with its score on the five-point scale.
SELECT order_id, if(review_score > 5, review_score // 10, review_score) AS review_score
FROM order_reviews
