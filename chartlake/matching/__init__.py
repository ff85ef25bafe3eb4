"""Fuzzy matching and entity resolution for names, titles and albums."""
