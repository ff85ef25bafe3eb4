"""Test helpers: synthetic tables, brute-force reference implementations of the jobs, and result assertions."""
