-- Each customer's group: everyone reachable through shared buyer accounts.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM market_users a JOIN market_users b USING (buyer_id)
    WHERE a.user_id != b.user_id
), reach AS (
    SELECT DISTINCT user_id, user_id AS reached FROM market_users WHERE user_id IS NOT NULL
    UNION
    SELECT reach.user_id, neighbour FROM reach JOIN links ON links.user_id = reached
), members AS (
    SELECT user_id, min(reached) AS group_id FROM reach GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT buyer_id) AS group_buyers
    FROM members JOIN market_users USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_buyers FROM members JOIN sizes USING (group_id)
