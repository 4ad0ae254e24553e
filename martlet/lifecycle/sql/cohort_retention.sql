-- Activity and spend of each first-purchase cohort by month.
-- uses: purchase_history
WITH aged AS (
    SELECT *, date_trunc('month', min(purchase_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM purchase_history
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_ts::DATE)::INTEGER AS months_since,
           count(DISTINCT user_id) AS active_users, sum(spend)::DECIMAL(20, 2) AS spend
    FROM aged
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_users, active_users, active_users / cohort_users AS retention, spend,
       $rounded(so_far, cohort_users) AS cumulative_spend_per_user
FROM (SELECT *, sum(spend) OVER (PARTITION BY cohort_month ORDER BY months_since) AS so_far FROM cells)
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM aged GROUP BY ALL) USING (cohort_month)
