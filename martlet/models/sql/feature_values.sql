-- One row per mart row and numeric feature, as stored and with an absent rating as null.
-- uses: customer_features
SELECT user_id, region, first_order_ts, feature, stored,
       if(feature = 'avg_order_rating' AND NOT is_rated, NULL, stored) AS observed
FROM (
    SELECT user_id, region, first_order_ts, num_orders_with_rating > 0 AS is_rated,
           COLUMNS(* EXCLUDE (user_id, region, first_order_ts, last_order_ts))::DOUBLE
    FROM customer_features
) UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE (user_id, region, first_order_ts, is_rated))))
