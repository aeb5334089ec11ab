"""Warehouse tables, stored as Parquet directories and updated through atomic commits."""
