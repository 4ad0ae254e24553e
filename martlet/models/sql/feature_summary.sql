-- The distribution of each feature in each region.
-- uses: feature_values
SELECT * EXCLUDE (ascending),
       ascending[(present_rows + 1) // 2] AS median_value, ascending[(99 * present_rows + 99) // 100] AS p99_value
FROM (
    SELECT region, feature, count(observed) AS present_rows, count(*) - count(observed) AS missing_rows,
           min(observed) AS min_value, max(observed) AS max_value, avg(observed) AS mean_value,
           stddev_pop(observed) AS stddev_value, list(observed ORDER BY observed NULLS LAST) AS ascending
    FROM feature_values
    GROUP BY region, feature
)
