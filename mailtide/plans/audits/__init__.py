"""Data quality checks for extracts and stored tables, to run before relying on the reports."""
