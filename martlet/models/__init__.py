"""Models built on the mart: segmentation, churn, loyalty and spend forecasting, plus input validation."""
