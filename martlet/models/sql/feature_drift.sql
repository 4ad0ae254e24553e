-- The population stability index of each feature between customers won in 2023 and in 2024.
-- uses: feature_names, feature_values
WITH cuts AS (
    SELECT feature, list_distinct([ascending[(k * n + 9) // 10] FOR k IN range(1, 10)]) AS points
    FROM (
        SELECT feature, list(stored ORDER BY stored NULLS LAST) AS ascending, count(stored) AS n
        FROM feature_values WHERE year(first_order_ts) = 2023 GROUP BY feature
    )
), bins AS (
    SELECT feature, if(stored IS NULL, -1, len([point FOR point IN points IF point < stored])) AS bin,
           count(*) FILTER (year(first_order_ts) = 2023) AS base,
           count(*) FILTER (year(first_order_ts) = 2024) AS recent
    FROM feature_values LEFT JOIN cuts USING (feature)
    GROUP BY feature, bin
), shares AS (
    SELECT *, greatest(base / sum(base) OVER (PARTITION BY feature), 0.0001) AS p,
           greatest(recent / sum(recent) OVER (PARTITION BY feature), 0.0001) AS q
    FROM bins
)
SELECT feature, ifnull(sum(base), 0)::BIGINT AS base_rows, ifnull(sum(recent), 0)::BIGINT AS recent_rows,
       if(base_rows > 0 AND recent_rows > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM feature_names LEFT JOIN shares USING (feature)
GROUP BY feature
