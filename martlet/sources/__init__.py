"""Reading the marketplace's tables and storing results."""
