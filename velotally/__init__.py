"""Spark pipelines that ingest roadside cycle count files and compute flows, trends and cycle-kilometres."""

__version__ = "0.1.0"
