"""Classify the survey crews' free-text weather notes, ignoring case and leading spaces."""

from pyspark.sql import Column


def is_dry(weather: Column) -> Column:
    """Check whether the note starts with ``dry``."""
    return weather.rlike("(?i)^ *dry")


def is_wet(weather: Column) -> Column:
    """Check whether the note starts with ``wet`` or ``showers``."""
    return weather.rlike("(?i)^ *(?:wet|showers)")
