-- The three regions with the most distinct eligible orders.
-- uses: eligible_orders
SELECT region,
       count(DISTINCT order_id) AS order_count,
       (row_number() OVER (ORDER BY order_count DESC, region NULLS LAST))::INTEGER AS rank
FROM eligible_orders
GROUP BY region
QUALIFY rank <= 3
