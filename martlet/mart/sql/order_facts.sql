-- Each scoped order row with its rating, cost and payment flags.
-- uses: scoped_orders, order_ratings, order_costs, payment_flags
SELECT *
FROM scoped_orders
NATURAL LEFT JOIN order_ratings
NATURAL LEFT JOIN order_costs
NATURAL LEFT JOIN payment_flags
