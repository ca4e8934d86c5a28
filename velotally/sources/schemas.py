"""Schemas of the input tables and the publisher's files."""

import re

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


COUNT_SCHEMA = build_schema(
    site_id=STRING,
    wave=STRING,
    survey_date=DATE,
    weather=STRING,
    start_time=STRING,
    day_type=STRING,
    survey_round=STRING,
    direction=STRING,
    path_type=STRING,
    travel_mode=STRING,
    count_value=LONG,
)
LOADED_COUNT_SCHEMA = build_schema(
    COUNT_SCHEMA, source_file=STRING, loaded_at=TIMESTAMP
)
SITE_SCHEMA = build_schema(
    site_id=STRING,
    location_description=STRING,
    borough=STRING,
    area_text=STRING,
    road_text=STRING,
    on_panel=LONG,
    old_site_id=STRING,
    easting=DOUBLE,
    northing=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
NETWORK_LENGTH_SCHEMA = build_schema(
    functional_area=STRING, road_type=STRING, length=DOUBLE
)
DAILY_FLOW_SCHEMA = build_schema(
    year=LONG,
    wave=STRING,
    site_id=STRING,
    road_type=STRING,
    functional_area=STRING,
    borough=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    direction=STRING,
    avg_weekday_daily_flow=DOUBLE,
)
LINE_TYPE = ArrayType(build_schema(x=DOUBLE, y=DOUBLE))

COUNT_COLUMNS = tuple(COUNT_SCHEMA.names)
SITE_COLUMNS = tuple(SITE_SCHEMA.names)
POSITION_COLUMNS = ("easting", "northing", "latitude", "longitude")

TABLE_SCHEMAS = {
    "strategic_counts": LOADED_COUNT_SCHEMA,
    "cycleway_counts": LOADED_COUNT_SCHEMA,
    "count_files": build_schema(
        delivery_id=LONG, file_key=STRING, published_at=TIMESTAMP, body=STRING
    ),
    "bucket_listings": build_schema(
        page_id=LONG, fetched_at=TIMESTAMP, xml_text=STRING
    ),
    "site_register": build_schema(build_schema(row_no=LONG), SITE_SCHEMA),
    "site_files": build_schema(file_key=STRING, body=STRING),
    "length_files": build_schema(file_key=STRING, body=STRING),
    "road_links": build_schema(
        link_id=LONG,
        start_node=LONG,
        end_node=LONG,
        road_function=STRING,
        length_m=DOUBLE,
        vertices=LINE_TYPE,
    ),
    "monitoring_zones": build_schema(
        object_id=LONG, zone_name=STRING, rings=ArrayType(LINE_TYPE)
    ),
    "cycle_routes": build_schema(route_id=LONG, feature_json=STRING),
    "route_openings": build_schema(route_id=LONG, site_id=STRING, opening_year=LONG),
    "lake_objects": build_schema(
        upload_id=LONG, object_key=STRING, content=BinaryType()
    ),
}

# Maps count file headers to column names, in the publisher's order.
COUNT_HEADERS = {
    "Wave": "wave",
    "SiteID": "site_id",
    "Date": "survey_date",
    "Weather": "weather",
    "Time": "start_time",
    "Day": "day_type",
    "Round": "survey_round",
    "Direction": "direction",
    "Path": "path_type",
    "Mode": "travel_mode",
    "Count": "count_value",
}

# Maps site list headers to column names, in the publisher's order.
SITE_HEADERS = {
    "Site ID": "site_id",
    "Location description": "location_description",
    "Borough": "borough",
    "Functional area for monitoring": "area_text",
    "Road type": "road_text",
    "Is it on the strategic CIO panel?": "on_panel",
    "Old site ID (legacy)": "old_site_id",
    "Easting (UK Grid)": "easting",
    "Northing (UK Grid)": "northing",
    "Latitude": "latitude",
    "Longitude": "longitude",
}

# The lake stores site lists with their original headers, sanitized for use as column names.
STORED_SITE_SCHEMA = build_schema(
    **{
        re.sub("[^0-9A-Za-z]", "_", header): SITE_SCHEMA[column].dataType
        for header, column in SITE_HEADERS.items()
    }
)

# Maps the headers of the GIS tool's length export to column names.
LENGTH_HEADERS = {
    "ZONE_min": "functional_area",
    "function": "road_type",
    "None": "length",
}
