"""Serving tables: the SQL copies of each layer that dashboards query."""
