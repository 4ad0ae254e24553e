-- Orders whose payment numbers are not exactly 1 to n.
SELECT order_id, len(numbers) AS payment_rows, len(numbers) - len(valid) AS invalid_rows,
       len(valid) - len(list_distinct(valid)) AS repeated_rows,
       ifnull(list_max(valid), 0) - len(list_distinct(valid)) AS missing_numbers,
       list_contains(valid, 1) AS has_first
FROM (
    SELECT order_id, list(payment_sequential ORDER BY payment_sequential) AS numbers,
           [number FOR number IN list(payment_sequential) IF number >= 1] AS valid
    FROM order_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE numbers IS DISTINCT FROM generate_series(1, len(numbers))
