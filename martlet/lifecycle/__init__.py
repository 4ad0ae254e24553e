"""Customer lifecycle analytics: acquisition, repeat purchases, loyalty and churn."""
