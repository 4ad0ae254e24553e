-- For customers who started before 2024, whether their third purchase came within 365 days of the first.
-- uses: purchase_history
SELECT user_id, user_id % 5 = 0 AS holdout,
       CASE WHEN min(purchase_ts) < TIMESTAMP '2024-01-01' THEN
           ifnull(max(purchase_ts) FILTER (order_number = 3) <= min(purchase_ts) + INTERVAL 365 DAY, false)::INTEGER
       END AS loyal
FROM purchase_history
GROUP BY user_id
