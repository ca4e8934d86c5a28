"""Data quality queries for the counts, and their reference SQL."""
