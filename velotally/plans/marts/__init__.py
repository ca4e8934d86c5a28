"""Queries that build warehouse tables, and their reference SQL."""
