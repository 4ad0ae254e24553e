-- Each order once, with its account and payments, after spellings and linked customers are unified.
-- uses: label_variants, linked_customer_groups
WITH listings AS (
    SELECT buyer_id, group_id, nullif(ifnull(usual_spelling, region), '') AS region
    FROM market_users LEFT JOIN linked_customer_groups USING (user_id)
    LEFT JOIN label_variants ON column_name = 'region' AND spelling = region
), accounts AS (
    SELECT buyer_id, max(max(group_id)) OVER (PARTITION BY buyer_id) AS user_id, region FROM listings
    GROUP BY buyer_id, region
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY region IS NULL, count(*) DESC, region) = 1
), latest AS (
    SELECT order_id, buyer_id, ifnull(usual_spelling, order_status) AS status, order_purchase_ts,
           count(*) OVER (PARTITION BY order_id) AS source_rows
    FROM market_orders LEFT JOIN label_variants ON column_name = 'order_status' AND spelling = order_status
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_ts DESC, order_purchase_ts DESC NULLS LAST, buyer_id DESC NULLS LAST, status DESC NULLS LAST
    )
), payments AS (
    SELECT order_id, payment_sequential, ifnull(usual_spelling, payment_type) AS kind
    FROM order_payments LEFT JOIN label_variants ON column_name = 'payment_type' AND spelling = payment_type
), habits AS (
    SELECT order_id,
           (count(*) FILTER (payment_sequential = 1 AND kind = 'денежный перевод') > 0)::INTEGER AS used_money_transfer,
           (count(*) FILTER (kind = 'промокод') > 0)::INTEGER AS used_promocode
    FROM payments GROUP BY order_id
)
SELECT order_id, buyer_id, status AS order_status, order_purchase_ts, user_id, region, source_rows,
       used_money_transfer, used_promocode
FROM latest LEFT JOIN accounts USING (buyer_id) LEFT JOIN habits USING (order_id)
