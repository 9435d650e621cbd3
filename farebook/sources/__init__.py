"""Readers and writers for Parquet directories, CSV files and warehouse tables."""
