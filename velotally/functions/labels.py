"""Labels for functional areas and road types, which together identify a stratum."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    substring_index,
    try_element_at,
    when,
)

UNKNOWN = "Unknown"
UNCLASSIFIED = "Unclassified"

# Labels for the code prefixes in a site's area and road type fields.
AREA_CODES = {"01": "Central", "02": "Inner", "03": "Outer"}
ROAD_CODES = {
    "01": "A Road",
    "02": "B Road",
    "03": "Minor Road",
    "04": "Local Street",
    "05": "Motor vehicle-free",
    "0": UNCLASSIFIED,
}

# Road classes in the map data that have a different name in the site register.
MAP_ROAD_CLASSES = {
    "Local Road": "Local Street",
    "Local Access Road": "Local Street",
    "Restricted Local Access Road": "Motor vehicle-free",
}

MAIN_ROADS = ("A Road", "B Road")


def code_prefix(text: Column) -> Column:
    """Extract the code before the first space, e.g. ``02`` from ``02 Inner``."""
    return substring_index(text, " ", 1)


def area_label(code: Column) -> Column:
    """Map a code to its functional area. Unmapped codes become ``Unknown``; nulls are preserved."""
    return when(code.isNotNull(), coalesce(_map_lookup(AREA_CODES, code), lit(UNKNOWN)))


def road_label(code: Column) -> Column:
    """Map a code to its road type. Unmapped codes become ``Unknown``; nulls are preserved."""
    return when(code.isNotNull(), coalesce(_map_lookup(ROAD_CODES, code), lit(UNKNOWN)))


def harmonize_road_class(road_class: Column) -> Column:
    """Convert a map road class to a road type so lengths can be joined to sites. Null becomes ``Unclassified``."""
    return coalesce(
        _map_lookup(MAP_ROAD_CLASSES, road_class), road_class, lit(UNCLASSIFIED)
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(text) for entry in mapping.items() for text in entry)), key
    )
