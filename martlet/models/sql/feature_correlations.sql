-- The Pearson correlation of every two features.
-- uses: feature_names, feature_values
WITH measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, regr_count(a.observed, b.observed) AS pair_rows,
           nullif(corr(a.observed, b.observed), 'NaN'::DOUBLE) AS correlation
    FROM feature_values a
    JOIN feature_values b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.region = b.region AND a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, ifnull(pair_rows, 0)::BIGINT AS pair_rows, correlation
FROM feature_names a
JOIN feature_names b ON a.feature < b.feature
LEFT JOIN measured ON feature_a = a.feature AND feature_b = b.feature
