"""Loads the DuckDB reference queries that define the expected results of the corpus reports."""

from pathlib import Path


def expected_sql(name: str) -> str:
    """Read the query in ``<name>.sql`` next to this module. The query references only the input tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
