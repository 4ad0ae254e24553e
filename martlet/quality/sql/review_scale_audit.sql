-- The use of the tenfold review scale by month.
SELECT date_trunc('month', review_ts)::DATE AS review_month, count(*) AS reviews,
       count(*) - count(review_score) AS null_scores, count(*) FILTER (review_score > 5) AS tenfold_scores,
       count(*) FILTER (rescaled NOT BETWEEN 1 AND 5) AS out_of_range_scores,
       avg(review_score) AS raw_mean, avg(rescaled) AS rescaled_mean
FROM (SELECT *, if(review_score > 5, review_score // 10, review_score) AS rescaled FROM order_reviews)
GROUP BY review_month
