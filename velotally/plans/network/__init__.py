"""Cycle-kilometre queries and their reference SQL."""
