"""Spatial and road graph queries, with reference SQL for validation."""
