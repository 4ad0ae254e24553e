"""The customer feature mart: one row per customer and region, built from five source tables."""
