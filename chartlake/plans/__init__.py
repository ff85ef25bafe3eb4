"""Batch jobs for the crawl, bronze, silver and gold stages, plus daily orchestration and maintenance."""
