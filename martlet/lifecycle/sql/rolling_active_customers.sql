-- Distinct customers in the 1, 7, 30 and 90 days up to each date.
-- uses: purchases
WITH active AS (
    SELECT DISTINCT user_id, purchase_ts::DATE AS active_date FROM purchases
), calendar AS (
    SELECT unnest(generate_series(min(active_date), max(active_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (activity_date - active_date < 1) AS active_1d,
       count(DISTINCT user_id) FILTER (activity_date - active_date < 7) AS active_7d,
       count(DISTINCT user_id) FILTER (activity_date - active_date < 30) AS active_30d,
       count(DISTINCT user_id) AS active_90d
FROM calendar LEFT JOIN active ON active_date BETWEEN activity_date - 89 AND activity_date
GROUP BY activity_date
