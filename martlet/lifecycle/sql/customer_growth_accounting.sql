-- New, retained, returned and lapsed customers per month.
-- uses: purchases
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', purchase_ts)::DATE AS activity_month FROM purchases
), calendar AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE AS activity_month
    FROM active
), moves AS (
    SELECT * FROM (
        SELECT *, true AS is_active, activity_month = min(activity_month) OVER (PARTITION BY user_id) AS is_first
        FROM active
    )
    FULL JOIN (
        SELECT user_id, (activity_month + INTERVAL 1 MONTH)::DATE AS activity_month, true AS was_active FROM active
    ) USING (user_id, activity_month)
)
SELECT activity_month, count(is_active) AS active_users, count(*) FILTER (is_first) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned_users,
       count(*) FILTER (was_active AND is_active IS NULL) AS lapsed_users
FROM calendar LEFT JOIN moves USING (activity_month)
GROUP BY activity_month
