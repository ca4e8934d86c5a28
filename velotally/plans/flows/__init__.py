"""Flow and trend queries, with reference SQL for validation."""
