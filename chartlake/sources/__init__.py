"""Data sources and storage: input tables, web pages, HTML tables and Parquet snapshots."""
