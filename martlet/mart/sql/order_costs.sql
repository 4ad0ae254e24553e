-- Price plus delivery per order id.
SELECT order_id, sum(price::DECIMAL(20, 2) + delivery_cost)::DECIMAL(20, 2) AS order_total_cost
FROM order_items
GROUP BY ALL
