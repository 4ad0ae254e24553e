"""Order ingestion for the warehouse: CSV exports, the change feed and the quarantine."""
