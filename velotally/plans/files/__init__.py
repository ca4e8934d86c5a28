"""Queries that inspect delivered files, with reference SQL for validation."""
