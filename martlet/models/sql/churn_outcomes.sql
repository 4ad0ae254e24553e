-- For each known customer in each snapshot, whether they placed no order in the six months from its date.
-- uses: eligible_orders, backfill_feature_snapshots
SELECT snapshot_date, user_id, region, user_id % 5 = 0 AS holdout,
       (NOT EXISTS (
           FROM eligible_orders e
           WHERE e.user_id = s.user_id
             AND order_purchase_ts >= snapshot_date AND order_purchase_ts < snapshot_date + INTERVAL 6 MONTH
       ))::INTEGER AS churned
FROM backfill_feature_snapshots s
WHERE user_id IS NOT NULL
