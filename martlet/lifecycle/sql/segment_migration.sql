-- Customers by their segment in one year and in the next.
-- uses: purchases, segment_bounds
WITH yearly AS (
    SELECT user_id, purchase_year, label
    FROM (SELECT user_id, year(purchase_ts)::INTEGER AS purchase_year, count(*) AS orders FROM purchases GROUP BY ALL)
    JOIN segment_bounds ON orders BETWEEN fewest AND most
)
SELECT from_year, ifnull(earlier, 'none') AS from_segment, ifnull(later, 'none') AS to_segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY from_year, from_segment) AS from_share
FROM (SELECT user_id, purchase_year AS from_year, label AS earlier FROM yearly)
FULL JOIN (SELECT user_id, purchase_year - 1 AS from_year, label AS later FROM yearly) USING (user_id, from_year)
WHERE from_year IN (2022, 2023)
GROUP BY from_year, from_segment, to_segment
