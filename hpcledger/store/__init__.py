"""Accounting table definitions, the Parquet store and the dashboard export."""
