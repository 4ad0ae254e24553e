-- Paying customers by spend, with their cumulative share and ABC class.
-- uses: customer_features
SELECT user_id, spend, spend_rank, so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN so_far - spend < 0.80 * total THEN 'A' WHEN so_far - spend < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM (
    SELECT user_id, sum(total_order_costs)::DECIMAL(20, 2) AS spend,
           row_number() OVER (ORDER BY spend DESC, user_id) AS spend_rank,
           sum(spend) OVER (ORDER BY spend DESC, user_id) AS so_far,
           sum(spend) OVER () AS total
    FROM customer_features
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING spend > 0
)
