-- The customers that two regions have in common.
-- uses: eligible_orders
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS users
    FROM (SELECT DISTINCT user_id, region FROM eligible_orders WHERE user_id IS NOT NULL AND region IS NOT NULL)
)
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a
JOIN members b ON a.user_id = b.user_id AND a.region < b.region
GROUP BY a.region, b.region, a.users, b.users
