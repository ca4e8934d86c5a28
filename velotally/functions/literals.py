"""Render Python values as Spark SQL literals for view and table definitions."""


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
