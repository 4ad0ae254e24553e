"""Reusable Spark SQL expressions: exact decimals, timestamp arithmetic and business labels."""
