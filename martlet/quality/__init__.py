"""Data quality checks for the source tables, which enforce no primary key, foreign key or value constraints."""
