"""Data quality checks for deliveries, raw tables and reports."""
