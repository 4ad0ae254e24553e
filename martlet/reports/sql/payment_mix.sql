-- Each mart region's orders by the type of their first payment.
-- uses: scoped_orders, order_costs, payment_flags
WITH first_types AS (
    SELECT order_id, min(payment_type) AS first_payment_type
    FROM order_payments
    WHERE payment_sequential = 1
    GROUP BY ALL
), totals AS (
    SELECT region, first_payment_type, count(*) AS order_count,
           count(*) FILTER (used_installments = 1) AS installment_orders,
           count(*) FILTER (used_promocode = 1) AS promo_orders,
           sum(order_total_cost) AS cost, count(order_total_cost) AS costed_orders
    FROM (SELECT DISTINCT region, order_id FROM scoped_orders WHERE order_id IS NOT NULL)
    NATURAL LEFT JOIN first_types NATURAL LEFT JOIN payment_flags NATURAL LEFT JOIN order_costs
    GROUP BY ALL
)
SELECT region, first_payment_type, order_count,
       order_count / sum(order_count) OVER (PARTITION BY region) AS region_share,
       installment_orders, promo_orders, $rounded(cost, costed_orders) AS avg_order_cost
FROM totals
