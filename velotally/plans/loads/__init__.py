"""Queries that load the data lake, with reference SQL for validation."""
