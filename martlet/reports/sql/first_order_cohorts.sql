-- Mart rows by the month of 2023 in which they begin.
-- uses: customer_features
SELECT ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь',
        'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month_number] AS month_name,
       new_users, orders::BIGINT AS total_orders,
       $rounded(costs, costed_rows) AS avg_order_cost,
       $rounded(ratings, mart_rows) AS avg_rating,
       $rounded(transfers, mart_rows) AS money_used_ratio,
       ((2 * lifetime_days + mart_rows) // (2 * mart_rows))::BIGINT AS avg_lifetime_days
FROM (
    SELECT month(first_order_ts) AS month_number, count(DISTINCT user_id) AS new_users, count(*) AS mart_rows,
           sum(total_orders) AS orders, sum(avg_order_cost) AS costs, count(avg_order_cost) AS costed_rows,
           sum(avg_order_rating) AS ratings, sum(used_money_transfer) AS transfers,
           sum(lifetime_seconds // 86400) AS lifetime_days
    FROM customer_features
    WHERE year(first_order_ts) = 2023
    GROUP BY ALL
)
