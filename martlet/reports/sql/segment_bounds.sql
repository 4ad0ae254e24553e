-- The order-frequency segments, each with the least and the greatest order count that it takes.
SELECT * FROM (VALUES
    ('1 заказ', 1, 1),
    ('2 - 5 заказов', 2, 5),
    ('6 - 10 заказов', 6, 10),
    ('11+ заказов', 11, 9223372036854775807)
) AS bounds(label, fewest, most)
