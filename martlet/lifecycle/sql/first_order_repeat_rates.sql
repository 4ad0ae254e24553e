-- The share of customers with a second purchase within 180 days, by the traits of their first.
-- uses: purchase_history, payment_flags, normalize_reviews
SELECT canceled, ifnull(used_promocode = 1, false) AS promo, ifnull(used_installments = 1, false) AS installments,
       CASE WHEN score IS NULL THEN 'unrated' WHEN score >= 4 THEN 'high' WHEN score >= 3 THEN 'middle' ELSE 'low' END
           AS rating_band,
       count(*) AS customers,
       count(*) FILTER (second_ts <= purchase_ts + INTERVAL 180 DAY) AS repeat_customers,
       repeat_customers / customers AS repeat_rate
FROM (FROM purchase_history WHERE order_number = 1 AND purchase_ts < TIMESTAMP '2024-07-01')
NATURAL LEFT JOIN (SELECT user_id, purchase_ts AS second_ts FROM purchase_history WHERE order_number = 2)
NATURAL LEFT JOIN payment_flags
NATURAL LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM normalize_reviews GROUP BY ALL)
GROUP BY canceled, promo, installments, rating_band
