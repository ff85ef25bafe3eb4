"""Read-only audits of crawls, data layers, the star schema and storage buckets."""
