-- Each mart row's customer, orders, spend and segment.
-- uses: segmented_customers
SELECT user_id, total_orders, total_order_costs, segment FROM segmented_customers
