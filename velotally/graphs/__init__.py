"""Iterative graph algorithms for the road network and site id lineage."""
