-- The eligible order rows of the busiest regions.
-- uses: eligible_orders, top_regions
SELECT * FROM eligible_orders SEMI JOIN top_regions USING (region)
