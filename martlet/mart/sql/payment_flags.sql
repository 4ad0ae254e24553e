-- How each order id was paid.
SELECT order_id,
       (count(*) FILTER (payment_sequential = 1 AND payment_type = 'денежный перевод') > 0)::INTEGER
           AS used_money_transfer,
       (count(*) FILTER (payment_installments > 1) > 0)::INTEGER AS used_installments,
       (count(*) FILTER (payment_type = 'промокод') > 0)::INTEGER AS used_promocode
FROM order_payments
GROUP BY ALL
