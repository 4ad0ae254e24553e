-- Orders, customers, revenue and its growth per mart region and month.
-- uses: scoped_orders, order_costs
WITH dated AS (
    SELECT *, date_trunc('month', order_purchase_ts)::DATE AS order_month
    FROM scoped_orders
    WHERE order_id IS NOT NULL AND order_purchase_ts IS NOT NULL
), earned AS (
    SELECT region, order_month, sum(order_total_cost) AS amount
    FROM (SELECT DISTINCT region, order_month, order_id FROM dated WHERE order_status = 'Доставлено')
    NATURAL JOIN order_costs
    GROUP BY ALL
), monthly AS (
    SELECT region, order_month, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS customers,
           count(DISTINCT order_id) FILTER (order_status = 'Отменено') AS canceled_orders,
           ifnull(any_value(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM dated NATURAL LEFT JOIN earned
    GROUP BY region, order_month
)
SELECT m.*,
       (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS month_growth,
       (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0) AS year_growth
FROM monthly m
LEFT JOIN monthly p ON p.region = m.region AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.region = m.region AND y.order_month = m.order_month - INTERVAL 12 MONTH
