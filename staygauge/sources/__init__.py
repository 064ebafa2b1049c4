"""Readers for tables, CSV files, forms and logs, plus output table storage."""
