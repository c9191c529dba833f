"""Sinks for the staging area and for warehouse tables backed by Parquet files or a database."""
