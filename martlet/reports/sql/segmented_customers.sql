-- The mart with each row's segment.
-- uses: customer_features, segment_bounds
SELECT customer_features.*, ifnull(label, 'Неизвестно') AS segment
FROM customer_features
LEFT JOIN segment_bounds ON total_orders BETWEEN fewest AND most
