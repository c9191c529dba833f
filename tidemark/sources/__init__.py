"""Data sources: SQL databases, folders of Parquet tables and CSV files."""
