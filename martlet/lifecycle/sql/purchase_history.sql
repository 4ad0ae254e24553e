-- Each customer's purchases in sequence.
-- uses: purchases, order_costs
SELECT *, row_number() OVER history AS order_number,
       (epoch_us(purchase_ts) - epoch_us(lag(purchase_ts) OVER history)) // 1000000 AS gap_seconds,
       (sum(spend) OVER history)::DECIMAL(20, 2) AS running_spend
FROM (
    SELECT purchases.*, if(canceled, 0, ifnull(order_total_cost, 0))::DECIMAL(20, 2) AS spend
    FROM purchases NATURAL LEFT JOIN order_costs
)
WINDOW history AS (PARTITION BY user_id ORDER BY purchase_ts, order_id)
