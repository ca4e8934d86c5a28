"""Streaming queries and their reference SQL."""
