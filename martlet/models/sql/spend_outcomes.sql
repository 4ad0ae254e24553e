-- For customers known by mid 2024, what they spent in the rest of that year.
-- uses: purchase_history
SELECT user_id, user_id % 5 = 0 AS holdout,
       sum(if(purchase_ts >= TIMESTAMP '2024-07-01' AND year(purchase_ts) = 2024, spend, 0)) AS actual_spend
FROM purchase_history
GROUP BY user_id
HAVING min(purchase_ts) < TIMESTAMP '2024-07-01'
