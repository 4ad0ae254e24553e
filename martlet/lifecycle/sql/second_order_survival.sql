-- Kaplan-Meier curves of the days from the first purchase to the second.
-- uses: purchases
WITH customers AS (
    SELECT year(times[1])::INTEGER AS cohort_year, len(times) > 1 AS has_second,
           ((epoch_us(ifnull(times[2], TIMESTAMP '2025-01-01')) - epoch_us(times[1])) // 86400000000)::INTEGER
               AS duration_days
    FROM (
        SELECT list(purchase_ts ORDER BY purchase_ts) AS times
        FROM purchases WHERE purchase_ts < TIMESTAMP '2025-01-01' GROUP BY user_id
    )
), steps AS (
    SELECT cohort_year, duration_days,
           (sum(count(*)) OVER (PARTITION BY cohort_year ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_second) AS reordered, count(*) FILTER (NOT has_second) AS censored
    FROM customers
    GROUP BY cohort_year, duration_days
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY cohort_year ORDER BY duration_days) AS survival
FROM steps
